-- Gaussian kernel density of arrival delay per carrier on 101 grid points.
WITH v AS (SELECT uniquecarrier, arrdelay AS v FROM flights WHERE arrdelay IS NOT NULL),
st AS (SELECT uniquecarrier, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM v GROUP BY uniquecarrier
       HAVING count(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT st.*, s * pow(n, -0.2) AS h, i.range::INT AS grid_index, lo + i.range * (hi - lo) / 100 AS x
      FROM st, range(0, 101) i)
SELECT g.uniquecarrier, grid_index, x, h AS bandwidth,
       sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h)) / sqrt(2 * pi())) / (n * h) AS density
FROM g JOIN v USING (uniquecarrier) GROUP BY g.uniquecarrier, grid_index, x, h, n
