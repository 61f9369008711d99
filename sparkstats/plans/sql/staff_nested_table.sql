-- The employee rows as stored.
SELECT * FROM staff
