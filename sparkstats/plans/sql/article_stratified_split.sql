-- 70% of each label class to train by key-hash rank.
WITH a AS (SELECT article_id, label, row_number() OVER (PARTITION BY label ORDER BY ('0x' || substr(md5('42:' || article_id), 1, 8))::BIGINT, article_id) AS r,
                  count(*) OVER (PARTITION BY label) AS n FROM articles WHERE label IS NOT NULL)
SELECT article_id, label, CASE WHEN r <= (7 * n + 5) // 10 THEN 'train' ELSE 'test' END AS split FROM a
