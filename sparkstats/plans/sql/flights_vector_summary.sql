-- Per-dimension summary of the complete delay-and-time vectors.
WITH c AS (SELECT * FROM flights WHERE depdelay IS NOT NULL AND arrdelay IS NOT NULL AND taxiout IS NOT NULL AND taxiin IS NOT NULL AND distance IS NOT NULL AND airtime IS NOT NULL)
SELECT 'depdelay' AS "column", count(*) AS count, avg(depdelay) AS mean, var_samp(depdelay) AS variance, min(depdelay) AS min, max(depdelay) AS max, count(*) FILTER (WHERE depdelay <> 0) AS num_nonzeros FROM c UNION ALL
SELECT 'arrdelay' AS "column", count(*) AS count, avg(arrdelay) AS mean, var_samp(arrdelay) AS variance, min(arrdelay) AS min, max(arrdelay) AS max, count(*) FILTER (WHERE arrdelay <> 0) AS num_nonzeros FROM c UNION ALL
SELECT 'taxiout' AS "column", count(*) AS count, avg(taxiout) AS mean, var_samp(taxiout) AS variance, min(taxiout) AS min, max(taxiout) AS max, count(*) FILTER (WHERE taxiout <> 0) AS num_nonzeros FROM c UNION ALL
SELECT 'taxiin' AS "column", count(*) AS count, avg(taxiin) AS mean, var_samp(taxiin) AS variance, min(taxiin) AS min, max(taxiin) AS max, count(*) FILTER (WHERE taxiin <> 0) AS num_nonzeros FROM c UNION ALL
SELECT 'distance' AS "column", count(*) AS count, avg(distance) AS mean, var_samp(distance) AS variance, min(distance) AS min, max(distance) AS max, count(*) FILTER (WHERE distance <> 0) AS num_nonzeros FROM c UNION ALL
SELECT 'airtime' AS "column", count(*) AS count, avg(airtime) AS mean, var_samp(airtime) AS variance, min(airtime) AS min, max(airtime) AS max, count(*) FILTER (WHERE airtime <> 0) AS num_nonzeros FROM c
