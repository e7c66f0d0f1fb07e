, days AS (SELECT DISTINCT mid, log_date FROM launches),
firsts AS (SELECT mid, min(log_date) AS cohort_date FROM days GROUP BY mid),
cohorts AS (SELECT cohort_date, count(*) AS new_devices FROM firsts GROUP BY cohort_date),
grid AS (
  SELECT cohort_date, new_devices, CAST(unnest(range(0, date_diff('day', cohort_date, (SELECT max(log_date) FROM days)) + 1)) AS INTEGER) AS day_number
  FROM cohorts
)
SELECT g.cohort_date, g.day_number, g.new_devices, count(d.mid) AS returned, count(d.mid) / g.new_devices AS share
FROM grid g LEFT JOIN (SELECT * FROM firsts JOIN days USING (mid)) d
  ON d.cohort_date = g.cohort_date AND date_diff('day', d.cohort_date, d.log_date) = g.day_number
GROUP BY 1, 2, 3
