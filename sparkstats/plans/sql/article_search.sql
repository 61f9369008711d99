-- Articles and matches of 'marpor' per source.
SELECT source, count(*) AS n_articles, count(*) FILTER (WHERE contains(body, 'marpor')) AS n_matching FROM articles GROUP BY source
