-- Per-carrier least-squares line of arrival on departure delay.
WITH g AS (SELECT uniquecarrier, count(*) AS n, regr_slope(arrdelay, depdelay) AS slope,
                  regr_intercept(arrdelay, depdelay) AS intercept, regr_sxx(arrdelay, depdelay) AS sxx,
                  regr_syy(arrdelay, depdelay) AS syy, regr_sxy(arrdelay, depdelay) AS sxy
           FROM flights WHERE arrdelay IS NOT NULL AND depdelay IS NOT NULL GROUP BY uniquecarrier),
f AS (SELECT *, sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) AS resid_sd FROM g WHERE n >= 3 AND sxx > 0)
SELECT uniquecarrier, n, slope, intercept, resid_sd, resid_sd / sqrt(sxx) AS se_slope,
       1.96 * resid_sd / sqrt(n) AS band_half_width_at_mean FROM f
