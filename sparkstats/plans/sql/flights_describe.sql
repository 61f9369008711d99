-- count, mean, sample sd, min, exact median and max of every numeric airline column.
WITH c AS (SELECT CAST(year AS DOUBLE) AS year, CAST(month AS DOUBLE) AS month, CAST(dayofmonth AS DOUBLE) AS dayofmonth, CAST(dayofweek AS DOUBLE) AS dayofweek, CAST(deptime AS DOUBLE) AS deptime, CAST(crsdeptime AS DOUBLE) AS crsdeptime, CAST(arrtime AS DOUBLE) AS arrtime, CAST(crsarrtime AS DOUBLE) AS crsarrtime, CAST(actualelapsedtime AS DOUBLE) AS actualelapsedtime, CAST(crselapsedtime AS DOUBLE) AS crselapsedtime, CAST(airtime AS DOUBLE) AS airtime, CAST(arrdelay AS DOUBLE) AS arrdelay, CAST(depdelay AS DOUBLE) AS depdelay, CAST(distance AS DOUBLE) AS distance, CAST(taxiin AS DOUBLE) AS taxiin, CAST(taxiout AS DOUBLE) AS taxiout, CAST(cancelled AS DOUBLE) AS cancelled, CAST(diverted AS DOUBLE) AS diverted, CAST(carrierdelay AS DOUBLE) AS carrierdelay, CAST(weatherdelay AS DOUBLE) AS weatherdelay, CAST(nasdelay AS DOUBLE) AS nasdelay, CAST(securitydelay AS DOUBLE) AS securitydelay, CAST(lateaircraftdelay AS DOUBLE) AS lateaircraftdelay FROM flights),
long AS (SELECT * FROM c UNPIVOT INCLUDE NULLS (v FOR col IN (year, month, dayofmonth, dayofweek, deptime, crsdeptime, arrtime, crsarrtime, actualelapsedtime, crselapsedtime, airtime, arrdelay, depdelay, distance, taxiin, taxiout, cancelled, diverted, carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay)))
SELECT col AS "column", count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, quantile_cont(v, 0.5) AS median, max(v) AS max
FROM long GROUP BY col
