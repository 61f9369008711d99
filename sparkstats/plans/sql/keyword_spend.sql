-- Total integer price and line count per watched query on channel 346.
WITH f AS (SELECT string_split(line, chr(9)) AS f FROM ad_lines),
k AS (SELECT DISTINCT regexp_replace(keyword, '^\s+|\s+$', '', 'g') AS q FROM ad_keywords)
SELECT f[4] AS query, CAST(sum(CAST(f[3] AS BIGINT)) AS BIGINT) AS total_price, count(*) AS n_lines
FROM f WHERE len(f) >= 51 AND f[10] = '346' AND regexp_full_match(f[3], '-?[0-9]+') AND f[4] IN (SELECT q FROM k)
GROUP BY f[4]
