-- Articles and positions of every space-mode term.
WITH t AS (SELECT article_id, list_filter(regexp_split_to_array(lower(body), '[ \t\n\r\f\v]+'), lambda x: x <> '') AS t FROM articles),
p AS (SELECT article_id, unnest(t) AS term, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos FROM t)
SELECT term, article_id, CAST(count(*) AS INTEGER) AS n, list(pos ORDER BY pos) AS positions FROM p GROUP BY term, article_id
