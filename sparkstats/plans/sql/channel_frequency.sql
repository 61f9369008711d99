-- Line and click counts per channel code.
WITH f AS (SELECT string_split(line, chr(9)) AS f FROM ad_lines)
SELECT f[10] AS channel, count(*) AS n_lines,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN CAST(f[2] AS BIGINT) END), 0) AS BIGINT) AS n_clicks
FROM f WHERE len(f) >= 10 GROUP BY f[10]
