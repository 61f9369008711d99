-- Kept and pooled levels of carrier, origin and destination (keep_top 0.8, own share 0.1).
WITH long AS (SELECT 'uniquecarrier' AS col, uniquecarrier AS level FROM flights UNION ALL
              SELECT 'origin', origin FROM flights UNION ALL SELECT 'dest', dest FROM flights),
tot AS (SELECT count(*)::DOUBLE AS total FROM flights),
c AS (SELECT col, level, count(*) AS n FROM long GROUP BY col, level),
s AS (SELECT col, level, n, n / total AS share,
             sum(n) OVER (PARTITION BY col ORDER BY n DESC, level ROWS UNBOUNDED PRECEDING) / total AS cum_share FROM c, tot),
k AS (SELECT *, (cum_share <= 0.8 OR share >= 0.1) AS kept FROM s),
pooled AS (SELECT col, '000_OTHERS' AS level, sum(n) AS n, sum(n) / max(total) AS share, NULL::DOUBLE AS cum_share, true AS kept
           FROM k, tot WHERE NOT kept GROUP BY col),
al AS (SELECT col, level, n, share, cum_share, kept FROM k UNION ALL SELECT * FROM pooled)
SELECT col AS "column", level, CAST(n AS BIGINT) AS n, share, cum_share, kept,
       CASE WHEN kept THEN CAST(row_number() OVER (PARTITION BY col, kept ORDER BY share DESC, level) - 1 AS INTEGER) END AS position
FROM al
