, hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) r(h)),
c AS (SELECT hours.hour,
        (SELECT count(DISTINCT mid) FROM activity a WHERE a.log_date = DATE '2024-03-10' AND a.log_hour = hours.hour) AS today,
        (SELECT count(DISTINCT mid) FROM activity a WHERE a.log_date = DATE '2024-03-09' AND a.log_hour = hours.hour) AS yesterday
      FROM hours)
SELECT hour, today, yesterday,
       CASE WHEN yesterday = 0 THEN NULL ELSE CAST(round(CAST(100 * (today - yesterday) AS DECIMAL(38,10)) / yesterday, 2) AS DOUBLE) END AS change_pct
FROM c
