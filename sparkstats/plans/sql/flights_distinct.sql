-- Distinct rows of the airline table.
SELECT DISTINCT * FROM flights
