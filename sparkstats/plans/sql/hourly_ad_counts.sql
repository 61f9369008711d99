-- Shows, clicks, spend and CTR per hour and channel of the good lines.
WITH f AS (SELECT string_split(line, chr(9)) AS f FROM ad_lines),
t AS (SELECT f, CASE WHEN regexp_full_match(f[1], '[0-9]{14}') THEN try_strptime(f[1], '%Y%m%d%H%M%S') END AS log_time,
             CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS click,
             CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS price,
             CASE WHEN regexp_full_match(f[13], '-?[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END AS rank FROM f),
g AS (SELECT * FROM t WHERE len(f) >= 56 AND log_time IS NOT NULL AND click IS NOT NULL AND price IS NOT NULL AND rank IS NOT NULL)
SELECT date_trunc('hour', log_time) AS hour, f[10] AS channel, count(*) AS shows, CAST(sum(click) AS BIGINT) AS clicks,
       CAST(sum(price) AS BIGINT) AS spend, sum(click) / count(*) AS ctr
FROM g GROUP BY ALL
