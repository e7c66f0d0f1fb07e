SELECT log_date, log_hour, CAST(count(DISTINCT mid) AS DOUBLE) AS devices_approx FROM activity GROUP BY log_date, log_hour
