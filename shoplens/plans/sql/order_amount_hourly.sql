SELECT create_hour, CAST(sum(total_amount) AS DOUBLE) AS order_amount, count(*) AS orders
FROM valid_orders WHERE create_date = DATE '2024-03-10' GROUP BY create_hour
