-- Diagonal discriminant without priors on unstandardized features.
WITH r AS (SELECT user_id, title, arg_max(rating, rated_at) AS rating FROM film_ratings WHERE rating IS NOT NULL GROUP BY ALL),
t AS (SELECT title, count(*) AS n, avg(rating) AS m FROM r GROUP BY title),
s AS (SELECT film_id, genres[1] AS label, m AS f1, n::DOUBLE AS f2 FROM films JOIN t USING (title) WHERE len(genres) > 0),
mo AS (SELECT label, avg(f1) m1, var_samp(f1) v1, avg(f2) m2, var_samp(f2) v2 FROM s WHERE film_id % 2 = 1 GROUP BY label
       HAVING count(*) >= 2 AND var_samp(f1) > 0 AND var_samp(f2) > 0),
te AS (SELECT * FROM s WHERE film_id % 2 = 0),
sc AS (SELECT te.film_id, te.label, mo.label AS cand, (te.f1 - m1) ^ 2 / v1 + (te.f2 - m2) ^ 2 / v2 AS score FROM te, mo),
b AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY score, cand) AS r FROM sc)
SELECT film_id, label, cand AS predicted FROM b WHERE r = 1
