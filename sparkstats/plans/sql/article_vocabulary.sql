-- Word-mode terms with counts, less the 30 most frequent.
WITH t AS (SELECT article_id, unnest(list_filter(regexp_split_to_array(lower(body), '[^\p{L}\p{Nd}_]+'), lambda x: length(x) > 2)) AS token FROM articles),
c AS (SELECT token, count(*) AS n, count(DISTINCT article_id) AS n_docs FROM t GROUP BY token),
top AS (SELECT token FROM c ORDER BY n DESC, token LIMIT 30)
SELECT * FROM c WHERE token NOT IN (SELECT token FROM top)
