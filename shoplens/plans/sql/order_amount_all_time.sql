SELECT CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS order_amount, count(*) AS orders, min(create_date) AS first_day, max(create_date) AS last_day
FROM valid_orders
