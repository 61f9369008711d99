-- Exact five nearest other films on scaled scores, by brute force.
WITH r AS (SELECT user_id, title, arg_max(rating, rated_at) AS rating FROM film_ratings WHERE rating IS NOT NULL GROUP BY ALL),
t AS (SELECT title, count(*) AS n, avg(rating) AS m FROM r GROUP BY title),
s AS (SELECT film_id, m AS mean_rating, n AS n_raters FROM films JOIN t USING (title)),
st AS (SELECT min(mean_rating) a0, max(mean_rating) a1, min(n_raters) b0, max(n_raters) b1 FROM s),
p AS (SELECT film_id, CASE WHEN a1 > a0 THEN (mean_rating - a0) / (a1 - a0) ELSE 0 END AS x,
             CASE WHEN b1 > b0 THEN (n_raters - b0) / (b1 - b0)::DOUBLE ELSE 0 END AS y FROM s, st),
d AS (SELECT a.film_id, b.film_id AS neighbor_id, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
      FROM p a JOIN p b ON a.film_id <> b.film_id),
k AS (SELECT film_id, CAST(row_number() OVER (PARTITION BY film_id ORDER BY round(distance, 12), neighbor_id) AS INTEGER) AS rank, neighbor_id, distance FROM d)
SELECT * FROM k WHERE rank <= 5
