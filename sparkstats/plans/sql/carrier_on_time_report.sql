WITH f AS (SELECT DISTINCT * FROM flights)
SELECT uniquecarrier, year, month, count(*) AS n_flights, avg((cancelled = 1)::INT) AS cancelled_share, avg((diverted = 1)::INT) AS diverted_share,
       avg(coalesce(arrdelay < 15, false)::INT) AS on_time_share, coalesce(sum(carrierdelay), 0) AS carrier_minutes,
       coalesce(sum(weatherdelay), 0) AS weather_minutes, coalesce(sum(nasdelay), 0) AS nas_minutes,
       coalesce(sum(securitydelay), 0) AS security_minutes, coalesce(sum(lateaircraftdelay), 0) AS late_aircraft_minutes
FROM f GROUP BY ROLLUP (uniquecarrier, year, month)
