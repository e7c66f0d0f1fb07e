, firsts AS (SELECT mid, min(log_date) AS first_day FROM launches GROUP BY mid)
SELECT l.log_date, count(DISTINCT l.mid) FILTER (WHERE l.log_date = f.first_day) AS new_devices, count(DISTINCT l.mid) AS active
FROM launches l JOIN firsts f USING (mid) GROUP BY l.log_date
