-- Typed good ad-log lines: 56 or more fields, a valid 14-digit time, integer click, price and rank.
WITH f AS (SELECT source_file, string_split(line, chr(9)) AS f FROM ad_lines),
t AS (SELECT source_file, f, CASE WHEN regexp_full_match(f[1], '[0-9]{14}') THEN try_strptime(f[1], '%Y%m%d%H%M%S') END AS log_time,
             CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS click,
             CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS price,
             CASE WHEN regexp_full_match(f[13], '-?[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END AS rank FROM f)
SELECT source_file, log_time, click, price, f[4] AS query, f[10] AS channel, rank, f[54] AS images, f[56] AS tags
FROM t WHERE len(f) >= 56 AND log_time IS NOT NULL AND click IS NOT NULL AND price IS NOT NULL AND rank IS NOT NULL
