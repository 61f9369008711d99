-- At most 500 hash-chosen (departure, arrival) delay rows per carrier.
WITH f AS (SELECT uniquecarrier, depdelay, arrdelay,
             concat_ws('|', year, month, dayofmonth, uniquecarrier, flightnum, origin, dest, CAST(crsdeptime AS BIGINT)) AS row_key
           FROM flights WHERE depdelay IS NOT NULL AND arrdelay IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY uniquecarrier ORDER BY ('0x' || substr(md5('11:' || row_key), 1, 8))::BIGINT, row_key) AS r FROM f)
SELECT uniquecarrier, row_key, depdelay, arrdelay FROM r WHERE r <= 500
