-- Mid price of every row, in double.
SELECT exchange, symbol, ymd, (price_open::DOUBLE + price_close::DOUBLE) / 2 AS mid_price FROM stock_days
