, hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) r(h))
SELECT hours.hour,
       (SELECT count(*) FROM first_launch f WHERE f.log_date = DATE '2024-03-10' AND f.log_hour = hours.hour) AS dau_today,
       (SELECT count(*) FROM first_launch f WHERE f.log_date = DATE '2024-03-09' AND f.log_hour = hours.hour) AS dau_yesterday,
       CAST(coalesce((SELECT sum(total_amount) FROM valid_orders v WHERE v.create_date = DATE '2024-03-10' AND v.create_hour = hours.hour), 0) AS DOUBLE) AS amount_today,
       CAST(coalesce((SELECT sum(total_amount) FROM valid_orders v WHERE v.create_date = DATE '2024-03-09' AND v.create_hour = hours.hour), 0) AS DOUBLE) AS amount_yesterday,
       (SELECT count(DISTINCT mid) FROM launches WHERE log_date = DATE '2024-03-10') AS dau_total,
       (SELECT count(*) FROM (SELECT mid FROM launches GROUP BY mid HAVING min(log_date) = DATE '2024-03-10')) AS new_devices,
       CAST(coalesce((SELECT sum(total_amount) FROM valid_orders WHERE create_date = DATE '2024-03-10'), 0) AS DOUBLE) AS order_total
FROM hours
