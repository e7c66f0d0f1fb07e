, q AS (SELECT list_distinct(regexp_extract_all(regexp_replace(lower('Blue Jacket'), '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+')) AS qt),
corpus AS (SELECT * FROM sale_tokens WHERE dt = DATE '2024-03-10'),
hits AS (SELECT corpus.* FROM corpus, q WHERE len(q.qt) > 0 AND len(list_filter(q.qt, lambda x: NOT list_contains(corpus.tokens, x))) = 0)
SELECT 'under_20' AS band, count(*) FILTER (WHERE user_age < 20) AS lines FROM hits
UNION ALL SELECT '20_29', count(*) FILTER (WHERE user_age BETWEEN 20 AND 29) FROM hits
UNION ALL SELECT '30_up', count(*) FILTER (WHERE user_age >= 30) FROM hits
