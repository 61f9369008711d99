-- One observation per (origin, year, month): cancellations, log traffic and calendar terms.
SELECT origin, year, month, CAST(count(*) FILTER (WHERE cancelled = 1) AS DOUBLE) AS y, 1.0::DOUBLE AS intercept,
       ln(count(*)) AS log_flights, (month IN (12, 1, 2))::DOUBLE AS winter, (month IN (6, 7, 8))::DOUBLE AS summer,
       ln(coalesce(avg(distance), 1.0) + 1.0) AS log_distance, avg(CASE WHEN dayofweek >= 6 THEN 1.0 ELSE 0.0 END) AS weekend_share
FROM flights GROUP BY origin, year, month
