-- The hour with the most scheduled movements of each airport, the earliest of equal ones.
WITH m AS (SELECT origin AS airport, crsdeptime AS t FROM flights UNION ALL SELECT dest, crsarrtime FROM flights),
h AS (SELECT airport, (floor(t / 100)::INT % 24) AS hour, count(*) AS n FROM m WHERE t BETWEEN 0 AND 2400 AND airport IS NOT NULL GROUP BY ALL)
SELECT airport, first(hour ORDER BY n DESC, hour) AS busiest_hour, max(n) AS n_busiest, sum(n)::BIGINT AS n_total FROM h GROUP BY airport
