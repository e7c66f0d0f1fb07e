SELECT id, create_date, total_amount FROM valid_orders
WHERE id NOT IN (SELECT order_id FROM line_images WHERE order_id IS NOT NULL)
