-- Carrier codes indexed from 0 by frequency, ties by code.
SELECT uniquecarrier, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, uniquecarrier) - 1 AS INTEGER) AS "index"
FROM flights GROUP BY uniquecarrier
