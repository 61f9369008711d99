-- Mean arrival delay and standard error per month.
SELECT year, month, count(*) AS n, avg(arrdelay) AS mean_arrdelay,
       CASE WHEN count(*) >= 2 THEN stddev_samp(arrdelay) / sqrt(count(*)) END AS std_error
FROM flights WHERE arrdelay IS NOT NULL GROUP BY year, month
