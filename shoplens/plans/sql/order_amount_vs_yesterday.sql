, hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS create_hour FROM range(24) r(h))
SELECT hours.create_hour,
       CAST(coalesce((SELECT sum(total_amount) FROM valid_orders v WHERE v.create_date = DATE '2024-03-10' AND v.create_hour = hours.create_hour), 0) AS DOUBLE) AS today,
       CAST(coalesce((SELECT sum(total_amount) FROM valid_orders v WHERE v.create_date = DATE '2024-03-09' AND v.create_hour = hours.create_hour), 0) AS DOUBLE) AS yesterday
FROM hours
