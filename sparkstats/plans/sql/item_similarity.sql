-- Pearson correlation per title pair with at least three shared raters.
WITH r AS (SELECT user_id, title, arg_max(rating, rated_at) AS rating FROM film_ratings WHERE rating IS NOT NULL GROUP BY ALL),
p AS (SELECT a.title AS title_a, b.title AS title_b, a.rating AS ra, b.rating AS rb
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.title < b.title)
SELECT title_a, title_b, count(*) AS n_raters, covar_samp(ra, rb) / nullif(stddev_samp(ra) * stddev_samp(rb), 0) AS correlation
FROM p GROUP BY ALL HAVING count(*) >= 3
