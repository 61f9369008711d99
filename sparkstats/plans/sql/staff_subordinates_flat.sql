-- One row per employee and listed subordinate.
SELECT name, CAST(p - 1 AS INTEGER) AS position, subordinates[p] AS subordinate FROM staff, range(1, len(subordinates) + 1) r(p)
