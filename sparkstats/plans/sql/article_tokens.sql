-- Word-mode tokens with positions among kept tokens.
WITH t AS (SELECT article_id, list_filter(regexp_split_to_array(lower(body), '[^\p{L}\p{Nd}_]+'), lambda x: length(x) > 2) AS t FROM articles)
SELECT article_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS token FROM t
