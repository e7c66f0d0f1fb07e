, q AS (SELECT list_distinct(regexp_extract_all(regexp_replace(lower('Blue Jacket'), '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+')) AS qt),
corpus AS (SELECT * FROM sale_tokens WHERE dt = DATE '2024-03-10'),
hits AS (SELECT corpus.* FROM corpus, q WHERE len(q.qt) > 0 AND len(list_filter(q.qt, lambda x: NOT list_contains(corpus.tokens, x))) = 0)
, c AS (SELECT count(*) FILTER (WHERE user_gender = 'M') AS m, count(*) FILTER (WHERE user_gender = 'F') AS f FROM hits)
SELECT 'M' AS gender, CASE WHEN m + f = 0 THEN 0.0 ELSE floor(1000 * m / (m + f)) / 10 END AS share FROM c
UNION ALL SELECT 'F', CASE WHEN m + f = 0 THEN 0.0 ELSE floor(1000 * f / (m + f)) / 10 END FROM c
