-- Stratified and simple hash samples of arrival delay beside the true mean.
WITH f AS (SELECT uniquecarrier, arrdelay,
             concat_ws('|', year, month, dayofmonth, uniquecarrier, flightnum, origin, dest, CAST(crsdeptime AS BIGINT)) AS k
           FROM flights WHERE arrdelay IS NOT NULL),
h AS (SELECT *, ('0x' || substr(md5('42:' || k), 1, 8))::BIGINT AS h42, ('0x' || substr(md5('7:' || k), 1, 8))::BIGINT AS h7,
             count(*) OVER (PARTITION BY uniquecarrier) AS nh FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY uniquecarrier ORDER BY h42, k) AS r42,
             greatest(1, floor(0.1 * nh + 0.5)) AS quota FROM h),
strat AS (SELECT uniquecarrier, max(nh) AS nh, avg(arrdelay) AS m, count(*) AS n FROM r WHERE r42 <= quota GROUP BY uniquecarrier),
tot AS (SELECT sum(n) AS n_sample, sum(nh * m) / sum(nh) AS stratified_mean FROM strat),
simple AS (SELECT avg(arrdelay) AS simple_mean FROM (SELECT arrdelay, row_number() OVER (ORDER BY h7, k) AS r FROM h)
           WHERE r <= (SELECT n_sample FROM tot))
SELECT CAST(n_sample AS BIGINT) AS n_sample, stratified_mean, simple_mean, (SELECT avg(arrdelay) FROM f) AS true_mean FROM tot, simple
