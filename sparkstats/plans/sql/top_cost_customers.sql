-- The three customers with the highest total store cost, with their names.
WITH t AS (SELECT customer_id, sum(store_cost) AS cost_total FROM shop_facts GROUP BY customer_id
           ORDER BY cost_total DESC, customer_id LIMIT 3)
SELECT CAST(row_number() OVER (ORDER BY cost_total DESC, t.customer_id) AS INTEGER) AS rank, t.customer_id, lname, fname, cost_total
FROM t LEFT JOIN shoppers s ON s.customer_id = t.customer_id
