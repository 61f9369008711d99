-- Per-symbol means and volume on exchange EXNA, in symbol order.
SELECT symbol, avg(price_close::DOUBLE) AS avg_close, avg(price_open::DOUBLE) AS avg_open,
       CAST(sum(volume) AS BIGINT) AS sum_volume, CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS position
FROM stock_days WHERE exchange = 'EXNA' GROUP BY symbol
