-- Largest fall from the highest price so far, its first day and the first day of that highest price.
WITH d AS (SELECT DISTINCT exchange, symbol, TRY_CAST(ymd AS DATE) AS day, price_adj_close::DOUBLE AS price FROM stock_days
           WHERE regexp_full_match(ymd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND price_adj_close > 0),
r AS (SELECT *, max(price) OVER (PARTITION BY exchange, symbol ORDER BY day) AS high FROM d WHERE day IS NOT NULL),
t AS (SELECT exchange, symbol, count(*) AS n_days, max(1 - price / high) AS max_drawdown,
             first(day ORDER BY 1 - price / high DESC, day) AS trough_day, first(high ORDER BY 1 - price / high DESC, day) AS top FROM r GROUP BY ALL)
SELECT exchange, symbol, n_days, max_drawdown, (SELECT min(day) FROM d WHERE d.exchange = t.exchange AND d.symbol = t.symbol AND d.price = t.top) AS peak_day,
       trough_day FROM t
