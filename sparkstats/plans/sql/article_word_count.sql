-- Occurrences of every white-space-separated word over all bodies.
WITH w AS (SELECT unnest(regexp_split_to_array(body, '[ \t\n\r\f\v]+')) AS word FROM articles)
SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word
