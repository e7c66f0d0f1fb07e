SELECT DATE '2024-03-10' AS log_date, count(DISTINCT mid) AS dau FROM launches WHERE log_date = DATE '2024-03-10'
