, o AS (SELECT DISTINCT id AS order_id FROM order_images WHERE id IS NOT NULL),
d AS (SELECT order_id, count(DISTINCT id) AS n FROM lines_latest WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(o.order_id, d.order_id) AS order_id, o.order_id IS NOT NULL AS has_order, coalesce(d.n, 0) AS n_lines,
       CASE WHEN o.order_id IS NOT NULL AND d.n > 0 THEN 'matched' WHEN o.order_id IS NOT NULL THEN 'order_only' ELSE 'line_only' END AS state
FROM o FULL OUTER JOIN d ON o.order_id = d.order_id
