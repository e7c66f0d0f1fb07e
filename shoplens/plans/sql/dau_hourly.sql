SELECT log_hour, count(*) AS dau FROM first_launch WHERE log_date = DATE '2024-03-10' GROUP BY log_hour
