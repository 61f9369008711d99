-- Mean arrival delay, air time and distance per day of week.
SELECT dayofweek, avg(arrdelay) AS mean_arrdelay, avg(airtime) AS mean_airtime, avg(distance) AS mean_distance
FROM flights GROUP BY dayofweek
