-- Customers and sales per pair of income bounds; sales to unknown customers have no bounds.
WITH p AS (SELECT customer_id, regexp_extract_all(yearly_income, '[0-9]+') AS b FROM shoppers),
c AS (SELECT customer_id, b[1]::BIGINT * 1000 AS income_low, b[2]::BIGINT * 1000 AS income_high FROM p),
n AS (SELECT income_low, income_high, count(*) AS n_customers FROM c GROUP BY ALL),
s AS (SELECT income_low, income_high, sum(store_sales) AS total FROM shop_facts LEFT JOIN c USING (customer_id) GROUP BY ALL),
k AS (SELECT income_low, income_high FROM n UNION SELECT income_low, income_high FROM s)
SELECT k.income_low, k.income_high, coalesce(n_customers, 0) AS n_customers, coalesce(total, 0)::DOUBLE AS total_sales,
       coalesce(total, 0)::DOUBLE / nullif(coalesce(n_customers, 0), 0) AS sales_per_customer
FROM k LEFT JOIN n ON k.income_low IS NOT DISTINCT FROM n.income_low AND k.income_high IS NOT DISTINCT FROM n.income_high
LEFT JOIN s ON k.income_low IS NOT DISTINCT FROM s.income_low AND k.income_high IS NOT DISTINCT FROM s.income_high
