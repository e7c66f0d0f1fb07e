, q AS (SELECT list_distinct(regexp_extract_all(regexp_replace(lower('Blue Jacket'), '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+')) AS qt),
corpus AS (SELECT * FROM sale_tokens WHERE dt = DATE '2024-03-10'),
hits AS (SELECT corpus.* FROM corpus, q WHERE len(q.qt) > 0 AND len(list_filter(q.qt, lambda x: NOT list_contains(corpus.tokens, x))) = 0)
, c AS (SELECT count(*) FILTER (WHERE user_age < 20) AS a, count(*) FILTER (WHERE user_age BETWEEN 20 AND 29) AS b,
                  count(*) FILTER (WHERE user_age >= 30) AS c3 FROM hits),
t AS (SELECT *, a + b + c3 AS tot FROM c)
SELECT 'under_20' AS band, CASE WHEN tot = 0 THEN 0.0 ELSE floor(1000 * a / tot) / 10 END AS share FROM t
UNION ALL SELECT '20_29', CASE WHEN tot = 0 THEN 0.0 ELSE floor(1000 * b / tot) / 10 END FROM t
UNION ALL SELECT '30_up', CASE WHEN tot = 0 THEN 0.0 ELSE floor(1000 * c3 / tot) / 10 END FROM t
