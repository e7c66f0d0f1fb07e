, hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS log_hour FROM range(24) r(h))
SELECT hours.log_hour, coalesce(n, 0) AS dau FROM hours
LEFT JOIN (SELECT log_hour, count(*) AS n FROM first_launch WHERE log_date = DATE '2024-03-10' GROUP BY log_hour) f USING (log_hour)
