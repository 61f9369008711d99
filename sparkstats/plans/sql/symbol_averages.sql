-- Mean prices of symbol AAAA per exchange.
SELECT exchange, avg(price_close::DOUBLE) AS avg_close, avg(price_open::DOUBLE) AS avg_open,
       avg(price_high::DOUBLE) AS avg_high, avg(price_low::DOUBLE) AS avg_low
FROM stock_days WHERE symbol = 'AAAA' GROUP BY exchange
