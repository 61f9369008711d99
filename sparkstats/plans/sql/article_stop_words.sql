-- Space-mode tokens less the 30 most frequent, renumbered.
WITH t AS (SELECT article_id, list_filter(regexp_split_to_array(lower(body), '[ \t\n\r\f\v]+'), lambda x: x <> '') AS t FROM articles),
p AS (SELECT article_id, unnest(t) AS token, generate_subscripts(t, 1) AS pos FROM t),
stop AS (SELECT token FROM p GROUP BY token ORDER BY count(*) DESC, token LIMIT 30),
k AS (SELECT * FROM p WHERE token NOT IN (SELECT token FROM stop))
SELECT article_id, CAST(row_number() OVER (PARTITION BY article_id ORDER BY pos) - 1 AS INTEGER) AS position, token FROM k
