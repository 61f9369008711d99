-- Min-max scaled mean rating and rater count of rated films.
WITH r AS (SELECT user_id, title, arg_max(rating, rated_at) AS rating FROM film_ratings WHERE rating IS NOT NULL GROUP BY ALL),
t AS (SELECT title, count(*) AS n, avg(rating) AS m FROM r GROUP BY title),
s AS (SELECT film_id, m AS mean_rating, n AS n_raters FROM films JOIN t USING (title)),
st AS (SELECT min(mean_rating) a0, max(mean_rating) a1, min(n_raters) b0, max(n_raters) b1 FROM s)
SELECT film_id, mean_rating, n_raters,
       CASE WHEN a1 > a0 THEN (mean_rating - a0) / (a1 - a0) ELSE 0 END AS x_rate,
       CASE WHEN b1 > b0 THEN (n_raters - b0) / (b1 - b0)::DOUBLE ELSE 0 END AS x_number FROM s, st
