-- Every pair of titles rated by one user, title_a < title_b.
WITH r AS (SELECT user_id, title, arg_max(rating, rated_at) AS rating FROM film_ratings WHERE rating IS NOT NULL GROUP BY ALL)
SELECT a.user_id, a.title AS title_a, b.title AS title_b, a.rating AS rating_a, b.rating AS rating_b
FROM r a JOIN r b ON a.user_id = b.user_id AND a.title < b.title
