SELECT entry_id, pos, id, CAST(create_time AS DATE) AS create_date, strftime(create_time, '%H') AS create_hour,
       CASE WHEN consignee_tel IS NOT NULL THEN substr(consignee_tel, 1, 4) || '*******' END AS tel_masked
FROM order_images WHERE id IS NOT NULL AND create_time IS NOT NULL
