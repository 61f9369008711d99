-- Shows, clicks and CTR per query, image url and rank for channel 367 in experiment 3106-1.
WITH f AS (SELECT string_split(line, chr(9)) AS f FROM ad_lines),
s AS (SELECT f[4] AS query, f[13] AS rank, CAST(f[2] AS BIGINT) AS click,
             CASE WHEN json_valid(replace(f[54], '''', '"')) THEN json_extract_string(replace(f[54], '''', '"'), '$[0].cs') END AS cs
      FROM f WHERE len(f) >= 56 AND f[10] = '367' AND contains(trim(f[56]), '3106-1'))
SELECT query, coalesce('http://img.adcdn.invalid/get?p=' || to_base64(encode('type=image/jpeg&n=vis&t=adimg&c=tb:ig&r=' || cs)), '-') AS image_url,
       rank, count(*) AS shows, CAST(sum(click) AS BIGINT) AS clicks, sum(click) / count(*) AS ctr
FROM s GROUP BY ALL
