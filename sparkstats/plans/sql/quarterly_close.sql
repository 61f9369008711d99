-- Mean close per symbol and quarter over rows with a valid YYYY-MM-DD day.
WITH d AS (SELECT symbol, price_close, TRY_CAST(try_strptime(ymd, '%Y-%m-%d') AS DATE) AS d FROM stock_days
           WHERE regexp_full_match(ymd, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT symbol, year(d) || 'Q' || ((month(d) + 2) // 3) AS quarter, count(*) AS n_days, avg(price_close::DOUBLE) AS avg_close
FROM d WHERE d IS NOT NULL GROUP BY ALL
