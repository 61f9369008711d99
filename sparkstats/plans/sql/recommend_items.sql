-- Five unseen titles per user, scored by their highest correlation with a rated title.
WITH r AS (SELECT user_id, title, arg_max(rating, rated_at) AS rating FROM film_ratings WHERE rating IS NOT NULL GROUP BY ALL),
p AS (SELECT a.title AS title_a, b.title AS title_b, a.rating AS ra, b.rating AS rb
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.title < b.title),
s AS (SELECT title_a, title_b, covar_samp(ra, rb) / nullif(stddev_samp(ra) * stddev_samp(rb), 0) AS c
      FROM p GROUP BY ALL HAVING count(*) >= 3),
bi AS (SELECT title_a AS seen, title_b AS cand, c FROM s WHERE c IS NOT NULL UNION ALL
         SELECT title_b, title_a, c FROM s WHERE c IS NOT NULL),
sc AS (SELECT r.user_id, cand, max(c) AS score FROM r JOIN bi ON r.title = bi.seen GROUP BY ALL),
un AS (SELECT * FROM sc WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = sc.user_id AND r.title = sc.cand)),
k AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, cand) AS INTEGER) AS rank, cand AS title, score FROM un)
SELECT * FROM k WHERE rank <= 5
