-- In-vocabulary token counts and relative frequencies per article.
WITH t AS (SELECT article_id, unnest(list_filter(regexp_split_to_array(lower(body), '[^\p{L}\p{Nd}_]+'), lambda x: length(x) > 2)) AS token FROM articles),
c AS (SELECT token, count(*) AS n FROM t GROUP BY token),
top AS (SELECT token FROM c ORDER BY n DESC, token LIMIT 30),
v AS (SELECT * FROM t WHERE token NOT IN (SELECT token FROM top)),
per AS (SELECT article_id, token, count(*) AS count FROM v GROUP BY ALL)
SELECT article_id, token, count, count / sum(count) OVER (PARTITION BY article_id) AS relative FROM per
