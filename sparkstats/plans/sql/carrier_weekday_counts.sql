-- Flight records per carrier and day of week.
SELECT uniquecarrier, dayofweek, count(*) AS n FROM flights GROUP BY uniquecarrier, dayofweek
