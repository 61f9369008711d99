-- X'X, X'y and y'y of the arrival-delay regression.
WITH d AS (SELECT 1.0::DOUBLE AS intercept, depdelay, taxiout, distance, arrdelay AS y FROM flights
           WHERE arrdelay IS NOT NULL AND depdelay IS NOT NULL AND taxiout IS NOT NULL AND distance IS NOT NULL),
t AS (SELECT * FROM (VALUES ('intercept', 0), ('depdelay', 1), ('taxiout', 2), ('distance', 3), ('y', 4)) v(name, idx)),
long AS (SELECT count(*) OVER () AS n_rows, unnest([intercept, depdelay, taxiout, distance, y]) AS v,
                unnest([0, 1, 2, 3, 4]) AS idx, rid FROM (SELECT *, row_number() OVER () AS rid FROM d))
SELECT a.name AS term_i, b.name AS term_j, sum(la.v * lb.v) AS value, CAST(max(la.n_rows) AS BIGINT) AS n_rows
FROM long la JOIN long lb USING (rid) JOIN t a ON a.idx = la.idx JOIN t b ON b.idx = lb.idx
WHERE (a.idx < 4 AND b.idx < 4) OR (a.idx < 4 AND b.idx = 4) OR (a.idx = 4 AND b.idx = 4)
GROUP BY a.name, b.name
