-- Per-symbol means and volume over days with open and close above 2.6, ranked by volume.
SELECT symbol, avg(price_close::DOUBLE) AS avg_close, avg(price_open::DOUBLE) AS avg_open,
       CAST(sum(volume) AS BIGINT) AS sum_volume,
       CAST(row_number() OVER (ORDER BY sum(volume) DESC NULLS LAST, symbol) AS INTEGER) AS rank
FROM stock_days WHERE price_open > 2.6 AND price_close > 2.6 GROUP BY symbol
