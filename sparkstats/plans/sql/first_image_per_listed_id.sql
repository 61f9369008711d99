-- Earliest catalogue row, ties by url, of every image id referenced in the log.
WITH f AS (SELECT string_split(line, chr(9)) AS f FROM ad_lines),
j AS (SELECT replace(f[54], '''', '"') AS j FROM f WHERE len(f) >= 56),
ids AS (SELECT DISTINCT unnest(CAST(json_extract_string(j, '$[*].cs') AS VARCHAR[])) AS cs FROM j WHERE json_valid(j)),
r AS (SELECT i.*, row_number() OVER (PARTITION BY cs ORDER BY seen_at, url) AS r FROM ad_images i WHERE cs IN (SELECT cs FROM ids))
SELECT cs, url, width, height, seen_at FROM r WHERE r = 1
