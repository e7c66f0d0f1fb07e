SELECT 1 AS seq, 'dau' AS id, '新增日活' AS name, CAST((SELECT count(DISTINCT mid) FROM launches WHERE log_date = DATE '2024-03-10') AS DOUBLE) AS value
UNION ALL SELECT 2, 'new_mid', '新增设备', CAST((SELECT count(*) FROM (SELECT mid FROM launches GROUP BY mid HAVING min(log_date) = DATE '2024-03-10')) AS DOUBLE)
UNION ALL SELECT 3, 'order_amount', '交易额', CAST(coalesce((SELECT sum(total_amount) FROM valid_orders WHERE create_date = DATE '2024-03-10'), 0) AS DOUBLE)
