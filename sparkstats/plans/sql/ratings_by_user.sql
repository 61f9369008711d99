-- Each user's latest rating per title, as a title-sorted list.
WITH r AS (SELECT user_id, title, arg_max(rating, rated_at) AS rating FROM film_ratings WHERE rating IS NOT NULL GROUP BY ALL)
SELECT user_id, CAST(count(*) AS INTEGER) AS n_items, list({'title': title, 'rating': rating} ORDER BY title) AS items
FROM r GROUP BY user_id
