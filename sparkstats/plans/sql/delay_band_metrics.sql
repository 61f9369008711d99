-- Multiclass metrics of the departure band predicting the arrival band.
WITH b AS (SELECT CASE WHEN arrdelay < 0 THEN 'early' WHEN arrdelay < 15 THEN 'ontime' ELSE 'late' END AS a,
                  CASE WHEN depdelay < 0 THEN 'early' WHEN depdelay < 15 THEN 'ontime' ELSE 'late' END AS p
           FROM flights WHERE arrdelay IS NOT NULL AND depdelay IS NOT NULL),
tot AS (SELECT count(*)::DOUBLE AS n, count(*) FILTER (WHERE a = p) AS ok FROM b),
ca AS (SELECT a AS c, count(*) AS na, count(*) FILTER (WHERE a = p) AS nok FROM b GROUP BY a),
cp AS (SELECT p AS c, count(*) AS np FROM b GROUP BY p),
per AS (SELECT ca.c, na, nok, coalesce(np, 0) AS np, nok / na::DOUBLE AS rec,
               CASE WHEN coalesce(np, 0) > 0 THEN nok / np::DOUBLE ELSE 0 END AS prec
        FROM ca LEFT JOIN cp USING (c)),
per2 AS (SELECT *, CASE WHEN rec + prec > 0 THEN 2 * rec * prec / (rec + prec) ELSE 0 END AS f1 FROM per),
pe AS (SELECT sum((na / tot.n) * (np / tot.n)) AS p_e FROM per2, tot)
SELECT ok / n AS accuracy, (ok / n - p_e) / (1 - p_e) AS kappa,
       (SELECT avg(rec) FROM per2) AS mean_recall,
       (SELECT sum(na / tot.n * prec) FROM per2, tot) AS weighted_precision,
       (SELECT sum(na / tot.n * rec) FROM per2, tot) AS weighted_recall,
       (SELECT sum(na / tot.n * f1) FROM per2, tot) AS weighted_f1
FROM tot, pe
