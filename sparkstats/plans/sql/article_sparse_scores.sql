-- Sum of term weight times relative frequency for every 2016 article; weights are class differences of mean frequency in 2015.
WITH a AS (SELECT *, published_at < TIMESTAMP '2016-01-01' AS train FROM articles WHERE label IS NOT NULL),
tok AS (SELECT article_id, label, train, unnest(list_filter(regexp_split_to_array(lower(body), '[^\p{L}\p{Nd}_]+'), lambda x: length(x) > 2)) AS token FROM a),
f AS (SELECT article_id, label, train, token, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY article_id) AS share
      FROM tok GROUP BY article_id, label, train, token),
top AS (SELECT token FROM f WHERE train GROUP BY token ORDER BY sum(n) DESC, token LIMIT 30),
size AS (SELECT count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 0) AS n0 FROM a WHERE train),
w AS (SELECT token, sum(CASE WHEN label = 1 THEN share / n1 ELSE -share / n0 END) AS weight FROM f, size
      WHERE train AND token NOT IN (SELECT token FROM top) GROUP BY token),
s AS (SELECT article_id, sum(share * weight) AS score FROM f JOIN w USING (token) WHERE NOT train GROUP BY article_id)
SELECT article_id, label, coalesce(score, 0) AS score, CASE WHEN score > 0 THEN 1 ELSE 0 END AS predicted FROM a LEFT JOIN s USING (article_id) WHERE NOT train
