-- Arrival band against departure band.
WITH b AS (SELECT CASE WHEN arrdelay < 0 THEN 'early' WHEN arrdelay < 15 THEN 'ontime' ELSE 'late' END AS actual,
                  CASE WHEN depdelay < 0 THEN 'early' WHEN depdelay < 15 THEN 'ontime' ELSE 'late' END AS predicted
           FROM flights WHERE arrdelay IS NOT NULL AND depdelay IS NOT NULL)
SELECT actual, predicted, count(*) AS n FROM b GROUP BY actual, predicted
