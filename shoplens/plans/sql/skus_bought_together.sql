WITH baskets AS (SELECT DISTINCT order_id, sku_id FROM sale_wide WHERE sku_id IS NOT NULL),
held AS (SELECT sku_id, count(*) AS n FROM baskets GROUP BY ALL),
pairs AS (
  SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL)
SELECT sku_a, sku_b, orders, x.n AS orders_a, y.n AS orders_b,
       orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN held x ON sku_a = x.sku_id JOIN held y ON sku_b = y.sku_id
