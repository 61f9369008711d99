-- Multinomial naive Bayes, (count + 1) / (total + 2), trained on 2015 and applied to 2016 labelled articles.
WITH a AS (SELECT * FROM articles WHERE label IS NOT NULL),
tr AS (SELECT * FROM a WHERE published_at < TIMESTAMP '2016-01-01'), te AS (SELECT * FROM a WHERE published_at >= TIMESTAMP '2016-01-01'),
tok AS (SELECT article_id, label, unnest(list_filter(regexp_split_to_array(lower(body), '[^\p{L}\p{Nd}_]+'), lambda x: length(x) > 2)) AS token FROM tr),
c AS (SELECT token, count(*) AS n, count(*) FILTER (WHERE label = 0) AS c0, count(*) FILTER (WHERE label = 1) AS c1 FROM tok GROUP BY token),
top AS (SELECT token FROM c ORDER BY n DESC, token LIMIT 30),
v AS (SELECT * FROM c WHERE token NOT IN (SELECT token FROM top)),
tot AS (SELECT sum(c0)::DOUBLE AS t0, sum(c1)::DOUBLE AS t1 FROM v),
m AS (SELECT token, ln((c0 + 1) / (t0 + 2)) AS lp0, ln((c1 + 1) / (t1 + 2)) AS lp1 FROM v, tot),
pri AS (SELECT avg(label::DOUBLE) AS p FROM tr),
tt AS (SELECT article_id, unnest(list_filter(regexp_split_to_array(lower(body), '[^\p{L}\p{Nd}_]+'), lambda x: length(x) > 2)) AS token FROM te),
s AS (SELECT article_id, sum(lp0) AS s0, sum(lp1) AS s1 FROM tt JOIN m USING (token) GROUP BY article_id),
o AS (SELECT te.article_id, te.label, coalesce(s0, 0) + ln(1 - p) AS score_0, coalesce(s1, 0) + ln(p) AS score_1
      FROM te LEFT JOIN s USING (article_id), pri)
SELECT *, CASE WHEN score_1 > score_0 THEN 1 ELSE 0 END AS predicted FROM o
