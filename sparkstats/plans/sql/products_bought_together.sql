WITH b AS (SELECT DISTINCT customer_id, product_id FROM shop_facts),
     n AS (SELECT count(DISTINCT customer_id) AS total FROM b),
     p AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY 1),
     pairs AS (SELECT x.product_id AS antecedent, y.product_id AS consequent, count(*) AS n_both
               FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT antecedent, consequent, n_both, n_both / total AS support, n_both / a.buyers AS confidence,
       (n_both / a.buyers) / (c.buyers / total) AS lift
FROM pairs, n, p a, p c WHERE a.product_id = antecedent AND c.product_id = consequent AND n_both * 100 >= total
