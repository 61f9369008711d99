-- Entries of M M' for the symbol-by-day close matrix.
WITH m AS (SELECT DISTINCT symbol, ymd, price_close::DOUBLE AS v FROM stock_days
           WHERE regexp_full_match(ymd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(ymd, '%Y-%m-%d') IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, sum(a.v * b.v) AS value, count(*) AS n_days
FROM m a JOIN m b USING (ymd) GROUP BY ALL
