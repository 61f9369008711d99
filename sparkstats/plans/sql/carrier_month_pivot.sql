-- Mean arrival delay by carrier and calendar month, wide.
SELECT uniquecarrier,
  avg(arrdelay) FILTER (WHERE month = 1) AS m01, avg(arrdelay) FILTER (WHERE month = 2) AS m02,
  avg(arrdelay) FILTER (WHERE month = 3) AS m03, avg(arrdelay) FILTER (WHERE month = 4) AS m04,
  avg(arrdelay) FILTER (WHERE month = 5) AS m05, avg(arrdelay) FILTER (WHERE month = 6) AS m06,
  avg(arrdelay) FILTER (WHERE month = 7) AS m07, avg(arrdelay) FILTER (WHERE month = 8) AS m08,
  avg(arrdelay) FILTER (WHERE month = 9) AS m09, avg(arrdelay) FILTER (WHERE month = 10) AS m10,
  avg(arrdelay) FILTER (WHERE month = 11) AS m11, avg(arrdelay) FILTER (WHERE month = 12) AS m12
FROM flights WHERE arrdelay IS NOT NULL GROUP BY uniquecarrier
