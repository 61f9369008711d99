-- First genre of each even-id film by vote of its five nearest odd-id films on standardized features.
WITH r AS (SELECT user_id, title, arg_max(rating, rated_at) AS rating FROM film_ratings WHERE rating IS NOT NULL GROUP BY ALL),
t AS (SELECT title, count(*) AS n, avg(rating) AS m FROM r GROUP BY title),
s AS (SELECT film_id, genres[1] AS label, m AS f1, n::DOUBLE AS f2 FROM films JOIN t USING (title) WHERE len(genres) > 0),
st AS (SELECT avg(f1) m1, stddev_samp(f1) s1, avg(f2) m2, stddev_samp(f2) s2 FROM s WHERE film_id % 2 = 1),
z AS (SELECT film_id, label, (f1 - m1) / s1 AS z1, (f2 - m2) / s2 AS z2 FROM s, st),
tr AS (SELECT * FROM z WHERE film_id % 2 = 1), te AS (SELECT * FROM z WHERE film_id % 2 = 0),
d AS (SELECT te.film_id, tr.label AS vote, row_number() OVER (PARTITION BY te.film_id ORDER BY
        round(sqrt((te.z1 - tr.z1) * (te.z1 - tr.z1) + (te.z2 - tr.z2) * (te.z2 - tr.z2)), 12), tr.film_id) AS k FROM te, tr),
v AS (SELECT film_id, vote, count(*) AS n FROM d WHERE k <= 5 GROUP BY ALL),
b AS (SELECT film_id, vote, row_number() OVER (PARTITION BY film_id ORDER BY n DESC, vote) AS r FROM v)
SELECT te.film_id, te.label, b.vote AS predicted FROM te LEFT JOIN b ON b.film_id = te.film_id AND b.r = 1
