-- Flights with junk tail numbers, coded cancellation reasons and missing or negative delay minutes repaired.
SELECT * REPLACE (
  CASE WHEN tailnum IS NULL OR regexp_full_match(trim(tailnum), '0*') OR length(trim(tailnum)) > 6 THEN 'unknown' ELSE trim(tailnum) END AS tailnum,
  CASE WHEN carrierdelay < 0 OR (carrierdelay IS NULL AND arrdelay IS NOT NULL) THEN 0 ELSE carrierdelay END AS carrierdelay,
  CASE WHEN weatherdelay < 0 OR (weatherdelay IS NULL AND arrdelay IS NOT NULL) THEN 0 ELSE weatherdelay END AS weatherdelay,
  CASE WHEN nasdelay < 0 OR (nasdelay IS NULL AND arrdelay IS NOT NULL) THEN 0 ELSE nasdelay END AS nasdelay,
  CASE WHEN securitydelay < 0 OR (securitydelay IS NULL AND arrdelay IS NOT NULL) THEN 0 ELSE securitydelay END AS securitydelay,
  CASE WHEN lateaircraftdelay < 0 OR (lateaircraftdelay IS NULL AND arrdelay IS NOT NULL) THEN 0 ELSE lateaircraftdelay END AS lateaircraftdelay)
FROM (SELECT * RENAME (cancellationcode AS cancellation_reason) FROM (SELECT * REPLACE (
  CASE WHEN cancelled = 1 THEN CASE cancellationcode WHEN 'A' THEN 'carrier' WHEN 'B' THEN 'weather' WHEN 'C' THEN 'nas'
       WHEN 'D' THEN 'security' ELSE 'unknown' END END AS cancellationcode) FROM flights))
