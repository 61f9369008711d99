-- Raters and mean rating per catalogue film.
WITH r AS (SELECT user_id, title, arg_max(rating, rated_at) AS rating FROM film_ratings WHERE rating IS NOT NULL GROUP BY ALL),
t AS (SELECT title, count(*) AS n, avg(rating) AS m FROM r GROUP BY title)
SELECT film_id, f.title, release_year, CAST(coalesce(n, 0) AS BIGINT) AS n_raters, m AS mean_rating FROM films f LEFT JOIN t USING (title)
