-- The three most delayed arrivals per origin airport.
WITH r AS (SELECT origin, CAST(row_number() OVER (PARTITION BY origin ORDER BY arrdelay DESC, year, month, dayofmonth,
                  crsdeptime, uniquecarrier, flightnum) AS INTEGER) AS rank,
                  arrdelay, year, month, dayofmonth, crsdeptime, uniquecarrier, flightnum, dest
           FROM flights WHERE arrdelay IS NOT NULL)
SELECT * FROM r WHERE rank <= 3
