, acc AS (SELECT uid, min(log_date) AS d FROM launches WHERE uid_ok GROUP BY uid),
peak AS (SELECT log_date, max(n) AS n FROM (SELECT log_date, log_hour, count(DISTINCT mid) AS n FROM activity GROUP BY ALL) GROUP BY log_date),
v AS (
  SELECT 'new_accounts' AS tile, 1 AS o, (SELECT count(*) FROM acc WHERE d = DATE '2024-03-10') AS today, (SELECT count(*) FROM acc WHERE d = DATE '2024-03-09') AS yesterday
  UNION ALL SELECT 'launches', 2, (SELECT count(*) FROM launches WHERE log_date = DATE '2024-03-10'), (SELECT count(*) FROM launches WHERE log_date = DATE '2024-03-09')
  UNION ALL SELECT 'cumulative_dau', 3, (SELECT count(DISTINCT mid) FROM launches WHERE log_date = DATE '2024-03-10'), (SELECT count(DISTINCT mid) FROM launches WHERE log_date = DATE '2024-03-09')
  UNION ALL SELECT 'peak_hour_active', 4, coalesce((SELECT n FROM peak WHERE log_date = DATE '2024-03-10'), 0), coalesce((SELECT n FROM peak WHERE log_date = DATE '2024-03-09'), 0)
)
SELECT tile, today, yesterday,
       CASE WHEN yesterday = 0 THEN NULL ELSE CAST(round(CAST(100 * (today - yesterday) AS DECIMAL(38,10)) / yesterday, 2) AS DOUBLE) END AS change_pct
FROM v
