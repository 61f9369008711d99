-- Rows in, complete rows kept, rows dropped.
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE COLUMNS(*) IS NOT NULL) AS rows_kept,
       count(*) - count(*) FILTER (WHERE COLUMNS(*) IS NOT NULL) AS rows_dropped
FROM flights
