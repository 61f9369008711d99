-- Random 70/30 split by key hash and a split holding out 2007.
WITH f AS (SELECT year, concat_ws('|', year, month, dayofmonth, uniquecarrier, flightnum, origin, dest,
                                  CAST(crsdeptime AS BIGINT)) AS row_key FROM flights)
SELECT row_key, year,
       CASE WHEN ((('0x' || substr(md5('42:' || row_key), 1, 8))::BIGINT + 0.5) / 4294967296.0) < 0.7 THEN 'train' ELSE 'test' END AS random_split,
       CASE WHEN year = 2007 THEN 'test' ELSE 'train' END AS time_split
FROM f
