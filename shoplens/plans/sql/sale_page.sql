, q AS (SELECT list_distinct(regexp_extract_all(regexp_replace(lower('Blue Jacket'), '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+')) AS qt),
corpus AS (SELECT * FROM sale_tokens WHERE dt = DATE '2024-03-10'),
hits AS (SELECT corpus.* FROM corpus, q WHERE len(q.qt) > 0 AND len(list_filter(q.qt, lambda x: NOT list_contains(corpus.tokens, x))) = 0)
, stats AS (SELECT count(*) AS n, avg(len(tokens)) AS avg_len FROM corpus),
qterm AS (SELECT unnest(qt) AS term FROM q),
df AS (SELECT term, (SELECT count(*) FROM corpus WHERE list_contains(corpus.tokens, term)) AS n_q FROM qterm),
scored AS (
  SELECT h.order_detail_id, h.sku_name, h.sku_price,
         sum(ln(1 + (s.n - df.n_q + 0.5) / (df.n_q + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(h.tokens) / s.avg_len))) AS score
  FROM hits h, stats s, (SELECT df.*, 0 AS z FROM df) df,
       LATERAL (SELECT len(list_filter(h.tokens, lambda x: x = df.term)) AS tf)
  GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (ORDER BY score DESC, order_detail_id) AS rank FROM scored)
SELECT rank, order_detail_id, sku_name, sku_price FROM ranked WHERE rank BETWEEN 11 AND 20
