-- Flights between each airport and its partners, both directions together.
WITH e AS (SELECT origin AS a, dest AS b FROM flights UNION ALL SELECT dest, origin FROM flights),
s AS (SELECT a, b, count(*) AS v FROM e WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY a, b)
SELECT a AS airport, list(b ORDER BY b) AS partners, list(v ORDER BY b) AS n_flights, sum(v)::BIGINT AS total FROM s GROUP BY a
