-- Every anchor href of every stored page, in page order.
WITH l AS (SELECT page_id, regexp_extract_all(html, '(?i)<a\s[^>]*href\s*=\s*["'']([^"'']*)["'']', 1) AS l FROM pages)
SELECT page_id, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS position, unnest(l) AS href, starts_with(unnest(l), '/') AS internal FROM l
