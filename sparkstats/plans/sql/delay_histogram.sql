-- Twelve equal-width bins of arrival delay, the last one closed.
WITH v AS (SELECT arrdelay AS v FROM flights WHERE arrdelay IS NOT NULL),
st AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 12 AS w FROM v),
b AS (SELECT CASE WHEN w = 0 THEN 12 ELSE 1 + (SELECT count(*) FROM range(1, 12) t(k) WHERE v >= lo + k * w) END AS bin
      FROM v, st),
spine AS (SELECT range::INT AS bin FROM range(1, 13))
SELECT spine.bin, lo + (spine.bin - 1) * w AS bin_start, lo + spine.bin * w AS bin_end,
       CAST(count(b.bin) AS BIGINT) AS n
FROM spine CROSS JOIN st LEFT JOIN b ON b.bin = spine.bin GROUP BY spine.bin, lo, w
