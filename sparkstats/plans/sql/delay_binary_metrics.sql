-- Late departure predicting late arrival.
WITH c AS (
  SELECT count(*) FILTER (WHERE arrdelay > 0 AND depdelay > 0) AS tp,
         count(*) FILTER (WHERE arrdelay <= 0 AND depdelay > 0) AS fp,
         count(*) FILTER (WHERE arrdelay > 0 AND depdelay <= 0) AS fn,
         count(*) FILTER (WHERE arrdelay <= 0 AND depdelay <= 0) AS tn
  FROM flights WHERE arrdelay IS NOT NULL AND depdelay IS NOT NULL),
m AS (SELECT *, (tp + tn) / (tp + fp + fn + tn)::DOUBLE AS accuracy,
             tp / nullif(tp + fp, 0)::DOUBLE AS precision, tp / nullif(tp + fn, 0)::DOUBLE AS recall FROM c)
SELECT tp, fp, fn, tn, accuracy, 1 - accuracy AS error_rate, precision, recall,
       2 * precision * recall / nullif(precision + recall, 0) AS f1 FROM m
