-- ROC area (ties one half) and trapezoidal PR area of departure delay scoring late arrival.
WITH r AS (SELECT depdelay AS s, (arrdelay > 0)::INT AS y FROM flights WHERE arrdelay IS NOT NULL AND depdelay IS NOT NULL),
per AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM r GROUP BY s),
tot AS (SELECT sum(pos)::DOUBLE AS P, sum(neg)::DOUBLE AS N FROM per),
cum AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp FROM per),
pts AS (SELECT cum.*, P, N, tp / P AS rec, tp / (tp + fp) AS prec,
               lag(tp / P, 1, 0) OVER (ORDER BY s DESC) AS rec0,
               lag(tp / (tp + fp)) OVER (ORDER BY s DESC) AS prec0 FROM cum, tot)
SELECT CAST(max(P) AS BIGINT) AS n_pos, CAST(max(N) AS BIGINT) AS n_neg,
       sum(pos * ((N - fp) + 0.5 * neg)) / (max(P) * max(N)) AS roc_area,
       sum((rec - rec0) * (prec + coalesce(prec0, prec)) / 2) AS pr_area
FROM pts
