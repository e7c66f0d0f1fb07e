, q AS (SELECT list_distinct(regexp_extract_all(regexp_replace(lower('Blue Jacket'), '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+')) AS qt),
corpus AS (SELECT * FROM sale_tokens WHERE dt = DATE '2024-03-10'),
hits AS (SELECT corpus.* FROM corpus, q WHERE len(q.qt) > 0 AND len(list_filter(q.qt, lambda x: NOT list_contains(corpus.tokens, x))) = 0)
SELECT user_age, count(*) AS lines FROM hits WHERE user_age IS NOT NULL
GROUP BY user_age ORDER BY lines DESC, user_age LIMIT 100
