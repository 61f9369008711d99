-- One row per employee and deduction, in list order.
SELECT name, address.city AS city, CAST(p - 1 AS INTEGER) AS position, deductions[p].kind AS kind, deductions[p].rate AS rate
FROM staff, range(1, len(deductions) + 1) r(p)
