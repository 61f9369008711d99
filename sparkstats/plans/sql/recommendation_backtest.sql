-- Rank of each user's latest-rated title among the unseen ones after withholding it.
WITH r AS (SELECT user_id, title, arg_max(rating, rated_at) AS rating, max(rated_at) AS latest FROM film_ratings WHERE rating IS NOT NULL GROUP BY ALL),
w AS (SELECT user_id, title FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY latest DESC, title) AS k,
                                         count(*) OVER (PARTITION BY user_id) AS n FROM r) WHERE k = 1 AND n > 1),
t AS (SELECT * FROM r ANTI JOIN w USING (user_id, title)),
p AS (SELECT a.title AS title_a, b.title AS title_b, a.rating AS ra, b.rating AS rb
      FROM t a JOIN t b ON a.user_id = b.user_id AND a.title < b.title),
s AS (SELECT title_a, title_b, covar_samp(ra, rb) / nullif(stddev_samp(ra) * stddev_samp(rb), 0) AS c
      FROM p GROUP BY ALL HAVING count(*) >= 3),
bi AS (SELECT title_a AS seen, title_b AS cand, c FROM s WHERE c IS NOT NULL UNION ALL
       SELECT title_b, title_a, c FROM s WHERE c IS NOT NULL),
sc AS (SELECT t.user_id, cand AS title, round(max(c), 9) AS score FROM t JOIN bi ON t.title = bi.seen GROUP BY ALL),
un AS (SELECT sc.* FROM sc ANTI JOIN t USING (user_id, title)),
k AS (SELECT user_id, title, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, title) AS rank,
             count(*) OVER (PARTITION BY user_id) AS n FROM un)
SELECT w.user_id, w.title, coalesce((SELECT count(*) FROM un WHERE un.user_id = w.user_id), 0) AS n_candidates, CAST(k.rank AS INTEGER) AS rank
FROM w LEFT JOIN k ON k.user_id = w.user_id AND k.title = w.title
