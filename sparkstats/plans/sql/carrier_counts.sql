-- Flight records per carrier, ranked largest first, ties by code.
SELECT uniquecarrier, count(*) AS n_flights,
       CAST(row_number() OVER (ORDER BY count(*) DESC, uniquecarrier) AS INTEGER) AS rank
FROM flights GROUP BY uniquecarrier
