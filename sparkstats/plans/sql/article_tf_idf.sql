-- tf x ln((N + 1) / (df + 1)) over space-mode terms.
WITH t AS (SELECT article_id, unnest(list_filter(regexp_split_to_array(lower(body), '[ \t\n\r\f\v]+'), lambda x: x <> '')) AS term FROM articles),
tf AS (SELECT article_id, term, count(*) AS tf FROM t GROUP BY ALL),
d AS (SELECT term, count(DISTINCT article_id) AS df FROM t GROUP BY term),
n AS (SELECT count(*) AS n FROM articles)
SELECT article_id, term, tf, ln((n + 1.0) / (df + 1.0)) AS idf, tf * ln((n + 1.0) / (df + 1.0)) AS tf_idf FROM tf JOIN d USING (term), n
