SELECT id, user_id, order_status, total_amount, create_time, create_date, create_hour,
       CASE WHEN consignee_tel IS NOT NULL THEN substr(consignee_tel, 1, 4) || '*******' END AS consignee_tel
FROM valid_orders
