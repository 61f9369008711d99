-- Total sales per store and share of the grand total.
SELECT store_id, sum(store_sales) AS total_sales, sum(store_sales) / (SELECT sum(store_sales) FROM shop_facts) AS share
FROM shop_facts GROUP BY store_id
