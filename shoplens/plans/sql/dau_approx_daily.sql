SELECT log_date, CAST(count(DISTINCT mid) AS DOUBLE) AS dau_approx FROM launches GROUP BY log_date
