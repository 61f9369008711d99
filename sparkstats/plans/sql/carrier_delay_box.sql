-- Quartiles, whiskers and outliers of arrival delay per carrier.
WITH v AS (SELECT uniquecarrier, arrdelay AS v FROM flights WHERE arrdelay IS NOT NULL),
q AS (SELECT uniquecarrier, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY uniquecarrier),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.uniquecarrier, b.n, q1, median, q3, min(v) FILTER (WHERE v >= lo) AS lower_whisker,
       max(v) FILTER (WHERE v <= hi) AS upper_whisker, count(*) FILTER (WHERE v < lo OR v > hi) AS n_outliers
FROM b JOIN v USING (uniquecarrier) GROUP BY b.uniquecarrier, b.n, q1, median, q3
