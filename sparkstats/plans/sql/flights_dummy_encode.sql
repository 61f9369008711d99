-- Encode carrier, origin and destination by the fitted level positions.
WITH long AS (SELECT 'uniquecarrier' AS col, uniquecarrier AS level FROM flights UNION ALL
              SELECT 'origin', origin FROM flights UNION ALL SELECT 'dest', dest FROM flights),
tot AS (SELECT count(*)::DOUBLE AS total FROM flights),
c AS (SELECT col, level, count(*) AS n FROM long GROUP BY col, level),
s AS (SELECT col, level, n, n / total AS share,
             sum(n) OVER (PARTITION BY col ORDER BY n DESC, level ROWS UNBOUNDED PRECEDING) / total AS cum_share FROM c, tot),
k AS (SELECT *, (cum_share <= 0.8 OR share >= 0.1) AS kept FROM s),
pooled AS (SELECT col, '000_OTHERS' AS level, sum(n) / max(total) AS share FROM k, tot WHERE NOT kept GROUP BY col),
al AS (SELECT col, level, share FROM k WHERE kept UNION ALL SELECT * FROM pooled),
pos AS (SELECT col, level, CAST(row_number() OVER (PARTITION BY col ORDER BY share DESC, level) - 1 AS INTEGER) AS position FROM al),
oth AS (SELECT col, position FROM pos WHERE level = '000_OTHERS')
SELECT f.origin, f.dest,
       coalesce(pc.position, (SELECT position FROM oth WHERE col = 'uniquecarrier')) AS carrier_index,
       coalesce(po.position, (SELECT position FROM oth WHERE col = 'origin')) AS origin_index,
       coalesce(pd.position, (SELECT position FROM oth WHERE col = 'dest')) AS dest_index
FROM flights f
LEFT JOIN pos pc ON pc.col = 'uniquecarrier' AND pc.level = f.uniquecarrier
LEFT JOIN pos po ON po.col = 'origin' AND po.level = f.origin
LEFT JOIN pos pd ON pd.col = 'dest' AND pd.level = f.dest
