SELECT DATE '2024-03-10' AS create_date, CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS order_amount, count(*) AS orders
FROM valid_orders WHERE create_date = DATE '2024-03-10'
