-- Appearances of each airport code as origin and as destination.
WITH codes AS (SELECT origin AS code, 1 AS o, 0 AS d FROM flights UNION ALL SELECT dest, 0, 1 FROM flights)
SELECT code, CAST(sum(o) AS BIGINT) AS n_origin, CAST(sum(d) AS BIGINT) AS n_dest, CAST(count(*) AS BIGINT) AS n
FROM codes GROUP BY code
