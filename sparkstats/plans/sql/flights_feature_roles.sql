-- Numeric columns with at most four distinct values are categorical, with their ascending levels.
WITH long AS (SELECT 'year' AS col, CAST(year AS DOUBLE) AS v FROM flights UNION ALL SELECT 'month' AS col, CAST(month AS DOUBLE) AS v FROM flights UNION ALL SELECT 'dayofmonth' AS col, CAST(dayofmonth AS DOUBLE) AS v FROM flights UNION ALL SELECT 'dayofweek' AS col, CAST(dayofweek AS DOUBLE) AS v FROM flights UNION ALL SELECT 'deptime' AS col, CAST(deptime AS DOUBLE) AS v FROM flights UNION ALL SELECT 'crsdeptime' AS col, CAST(crsdeptime AS DOUBLE) AS v FROM flights UNION ALL SELECT 'arrtime' AS col, CAST(arrtime AS DOUBLE) AS v FROM flights UNION ALL SELECT 'crsarrtime' AS col, CAST(crsarrtime AS DOUBLE) AS v FROM flights UNION ALL SELECT 'actualelapsedtime' AS col, CAST(actualelapsedtime AS DOUBLE) AS v FROM flights UNION ALL SELECT 'crselapsedtime' AS col, CAST(crselapsedtime AS DOUBLE) AS v FROM flights UNION ALL SELECT 'airtime' AS col, CAST(airtime AS DOUBLE) AS v FROM flights UNION ALL SELECT 'arrdelay' AS col, CAST(arrdelay AS DOUBLE) AS v FROM flights UNION ALL SELECT 'depdelay' AS col, CAST(depdelay AS DOUBLE) AS v FROM flights UNION ALL SELECT 'distance' AS col, CAST(distance AS DOUBLE) AS v FROM flights UNION ALL SELECT 'taxiin' AS col, CAST(taxiin AS DOUBLE) AS v FROM flights UNION ALL SELECT 'taxiout' AS col, CAST(taxiout AS DOUBLE) AS v FROM flights UNION ALL SELECT 'cancelled' AS col, CAST(cancelled AS DOUBLE) AS v FROM flights UNION ALL SELECT 'diverted' AS col, CAST(diverted AS DOUBLE) AS v FROM flights UNION ALL SELECT 'carrierdelay' AS col, CAST(carrierdelay AS DOUBLE) AS v FROM flights UNION ALL SELECT 'weatherdelay' AS col, CAST(weatherdelay AS DOUBLE) AS v FROM flights UNION ALL SELECT 'nasdelay' AS col, CAST(nasdelay AS DOUBLE) AS v FROM flights UNION ALL SELECT 'securitydelay' AS col, CAST(securitydelay AS DOUBLE) AS v FROM flights UNION ALL SELECT 'lateaircraftdelay' AS col, CAST(lateaircraftdelay AS DOUBLE) AS v FROM flights),
d AS (SELECT col, count(DISTINCT v) AS n_distinct FROM long GROUP BY col),
lv AS (SELECT col, list(DISTINCT v ORDER BY v) FILTER (WHERE v IS NOT NULL) AS levels FROM long GROUP BY col)
SELECT d.col AS "column", n_distinct, CASE WHEN n_distinct <= 4 THEN 'categorical' ELSE 'continuous' END AS role,
       CASE WHEN n_distinct <= 4 THEN levels END AS levels FROM d JOIN lv USING (col)
