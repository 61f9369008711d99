-- Pairs of consecutive space-mode tokens within an article.
WITH t AS (SELECT list_filter(regexp_split_to_array(lower(body), '[ \t\n\r\f\v]+'), lambda x: x <> '') AS t FROM articles),
b AS (SELECT unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS bigram FROM t WHERE len(t) >= 2)
SELECT bigram, count(*) AS n FROM b GROUP BY bigram
