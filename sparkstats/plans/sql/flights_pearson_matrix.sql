-- Pearson correlations of six delay-and-time columns over complete rows.
WITH c AS (SELECT * FROM flights WHERE depdelay IS NOT NULL AND arrdelay IS NOT NULL AND taxiout IS NOT NULL AND taxiin IS NOT NULL AND distance IS NOT NULL AND airtime IS NOT NULL)
SELECT 'depdelay' AS col_a, 'depdelay' AS col_b, covar_samp(depdelay, depdelay) / nullif(stddev_samp(depdelay) * stddev_samp(depdelay), 0) AS correlation FROM c UNION ALL
SELECT 'depdelay' AS col_a, 'arrdelay' AS col_b, covar_samp(depdelay, arrdelay) / nullif(stddev_samp(depdelay) * stddev_samp(arrdelay), 0) AS correlation FROM c UNION ALL
SELECT 'depdelay' AS col_a, 'taxiout' AS col_b, covar_samp(depdelay, taxiout) / nullif(stddev_samp(depdelay) * stddev_samp(taxiout), 0) AS correlation FROM c UNION ALL
SELECT 'depdelay' AS col_a, 'taxiin' AS col_b, covar_samp(depdelay, taxiin) / nullif(stddev_samp(depdelay) * stddev_samp(taxiin), 0) AS correlation FROM c UNION ALL
SELECT 'depdelay' AS col_a, 'distance' AS col_b, covar_samp(depdelay, distance) / nullif(stddev_samp(depdelay) * stddev_samp(distance), 0) AS correlation FROM c UNION ALL
SELECT 'depdelay' AS col_a, 'airtime' AS col_b, covar_samp(depdelay, airtime) / nullif(stddev_samp(depdelay) * stddev_samp(airtime), 0) AS correlation FROM c UNION ALL
SELECT 'arrdelay' AS col_a, 'depdelay' AS col_b, covar_samp(arrdelay, depdelay) / nullif(stddev_samp(arrdelay) * stddev_samp(depdelay), 0) AS correlation FROM c UNION ALL
SELECT 'arrdelay' AS col_a, 'arrdelay' AS col_b, covar_samp(arrdelay, arrdelay) / nullif(stddev_samp(arrdelay) * stddev_samp(arrdelay), 0) AS correlation FROM c UNION ALL
SELECT 'arrdelay' AS col_a, 'taxiout' AS col_b, covar_samp(arrdelay, taxiout) / nullif(stddev_samp(arrdelay) * stddev_samp(taxiout), 0) AS correlation FROM c UNION ALL
SELECT 'arrdelay' AS col_a, 'taxiin' AS col_b, covar_samp(arrdelay, taxiin) / nullif(stddev_samp(arrdelay) * stddev_samp(taxiin), 0) AS correlation FROM c UNION ALL
SELECT 'arrdelay' AS col_a, 'distance' AS col_b, covar_samp(arrdelay, distance) / nullif(stddev_samp(arrdelay) * stddev_samp(distance), 0) AS correlation FROM c UNION ALL
SELECT 'arrdelay' AS col_a, 'airtime' AS col_b, covar_samp(arrdelay, airtime) / nullif(stddev_samp(arrdelay) * stddev_samp(airtime), 0) AS correlation FROM c UNION ALL
SELECT 'taxiout' AS col_a, 'depdelay' AS col_b, covar_samp(taxiout, depdelay) / nullif(stddev_samp(taxiout) * stddev_samp(depdelay), 0) AS correlation FROM c UNION ALL
SELECT 'taxiout' AS col_a, 'arrdelay' AS col_b, covar_samp(taxiout, arrdelay) / nullif(stddev_samp(taxiout) * stddev_samp(arrdelay), 0) AS correlation FROM c UNION ALL
SELECT 'taxiout' AS col_a, 'taxiout' AS col_b, covar_samp(taxiout, taxiout) / nullif(stddev_samp(taxiout) * stddev_samp(taxiout), 0) AS correlation FROM c UNION ALL
SELECT 'taxiout' AS col_a, 'taxiin' AS col_b, covar_samp(taxiout, taxiin) / nullif(stddev_samp(taxiout) * stddev_samp(taxiin), 0) AS correlation FROM c UNION ALL
SELECT 'taxiout' AS col_a, 'distance' AS col_b, covar_samp(taxiout, distance) / nullif(stddev_samp(taxiout) * stddev_samp(distance), 0) AS correlation FROM c UNION ALL
SELECT 'taxiout' AS col_a, 'airtime' AS col_b, covar_samp(taxiout, airtime) / nullif(stddev_samp(taxiout) * stddev_samp(airtime), 0) AS correlation FROM c UNION ALL
SELECT 'taxiin' AS col_a, 'depdelay' AS col_b, covar_samp(taxiin, depdelay) / nullif(stddev_samp(taxiin) * stddev_samp(depdelay), 0) AS correlation FROM c UNION ALL
SELECT 'taxiin' AS col_a, 'arrdelay' AS col_b, covar_samp(taxiin, arrdelay) / nullif(stddev_samp(taxiin) * stddev_samp(arrdelay), 0) AS correlation FROM c UNION ALL
SELECT 'taxiin' AS col_a, 'taxiout' AS col_b, covar_samp(taxiin, taxiout) / nullif(stddev_samp(taxiin) * stddev_samp(taxiout), 0) AS correlation FROM c UNION ALL
SELECT 'taxiin' AS col_a, 'taxiin' AS col_b, covar_samp(taxiin, taxiin) / nullif(stddev_samp(taxiin) * stddev_samp(taxiin), 0) AS correlation FROM c UNION ALL
SELECT 'taxiin' AS col_a, 'distance' AS col_b, covar_samp(taxiin, distance) / nullif(stddev_samp(taxiin) * stddev_samp(distance), 0) AS correlation FROM c UNION ALL
SELECT 'taxiin' AS col_a, 'airtime' AS col_b, covar_samp(taxiin, airtime) / nullif(stddev_samp(taxiin) * stddev_samp(airtime), 0) AS correlation FROM c UNION ALL
SELECT 'distance' AS col_a, 'depdelay' AS col_b, covar_samp(distance, depdelay) / nullif(stddev_samp(distance) * stddev_samp(depdelay), 0) AS correlation FROM c UNION ALL
SELECT 'distance' AS col_a, 'arrdelay' AS col_b, covar_samp(distance, arrdelay) / nullif(stddev_samp(distance) * stddev_samp(arrdelay), 0) AS correlation FROM c UNION ALL
SELECT 'distance' AS col_a, 'taxiout' AS col_b, covar_samp(distance, taxiout) / nullif(stddev_samp(distance) * stddev_samp(taxiout), 0) AS correlation FROM c UNION ALL
SELECT 'distance' AS col_a, 'taxiin' AS col_b, covar_samp(distance, taxiin) / nullif(stddev_samp(distance) * stddev_samp(taxiin), 0) AS correlation FROM c UNION ALL
SELECT 'distance' AS col_a, 'distance' AS col_b, covar_samp(distance, distance) / nullif(stddev_samp(distance) * stddev_samp(distance), 0) AS correlation FROM c UNION ALL
SELECT 'distance' AS col_a, 'airtime' AS col_b, covar_samp(distance, airtime) / nullif(stddev_samp(distance) * stddev_samp(airtime), 0) AS correlation FROM c UNION ALL
SELECT 'airtime' AS col_a, 'depdelay' AS col_b, covar_samp(airtime, depdelay) / nullif(stddev_samp(airtime) * stddev_samp(depdelay), 0) AS correlation FROM c UNION ALL
SELECT 'airtime' AS col_a, 'arrdelay' AS col_b, covar_samp(airtime, arrdelay) / nullif(stddev_samp(airtime) * stddev_samp(arrdelay), 0) AS correlation FROM c UNION ALL
SELECT 'airtime' AS col_a, 'taxiout' AS col_b, covar_samp(airtime, taxiout) / nullif(stddev_samp(airtime) * stddev_samp(taxiout), 0) AS correlation FROM c UNION ALL
SELECT 'airtime' AS col_a, 'taxiin' AS col_b, covar_samp(airtime, taxiin) / nullif(stddev_samp(airtime) * stddev_samp(taxiin), 0) AS correlation FROM c UNION ALL
SELECT 'airtime' AS col_a, 'distance' AS col_b, covar_samp(airtime, distance) / nullif(stddev_samp(airtime) * stddev_samp(distance), 0) AS correlation FROM c UNION ALL
SELECT 'airtime' AS col_a, 'airtime' AS col_b, covar_samp(airtime, airtime) / nullif(stddev_samp(airtime) * stddev_samp(airtime), 0) AS correlation FROM c
