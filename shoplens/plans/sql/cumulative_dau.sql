, hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS log_hour FROM range(24) r(h))
SELECT hours.log_hour,
       (SELECT count(*) FROM first_launch f WHERE f.log_date = DATE '2024-03-10' AND f.log_hour <= hours.log_hour) AS today,
       (SELECT count(*) FROM first_launch f WHERE f.log_date = DATE '2024-03-09' AND f.log_hour <= hours.log_hour) AS yesterday
FROM hours
