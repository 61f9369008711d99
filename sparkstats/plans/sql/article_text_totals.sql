-- Articles, lines, words, code points and the most words in one line.
WITH l AS (SELECT unnest(string_split(body, chr(10))) AS line FROM articles),
w AS (SELECT len(list_filter(regexp_split_to_array(line, '[ \t\n\r\f\v]+'), lambda x: x <> '')) AS w FROM l)
SELECT (SELECT count(*) FROM articles) AS n_articles, count(*) AS n_lines, CAST(sum(w) AS BIGINT) AS n_words,
       (SELECT CAST(sum(length(body)) AS BIGINT) FROM articles) AS n_chars, CAST(max(w) AS INTEGER) AS max_words_per_line FROM w
