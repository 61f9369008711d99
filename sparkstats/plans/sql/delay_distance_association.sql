-- Sample covariance and correlation of distance and arrival delay.
SELECT count(*) AS n, covar_samp(distance, arrdelay) AS covariance,
       covar_samp(distance, arrdelay) / nullif(stddev_samp(distance) * stddev_samp(arrdelay), 0) AS correlation
FROM flights WHERE distance IS NOT NULL AND arrdelay IS NOT NULL
