, counts AS (SELECT log_date, count(*) AS n FROM launches GROUP BY log_date),
cal AS (SELECT CAST(unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY)) AS DATE) AS log_date FROM counts),
days AS (SELECT cal.log_date, coalesce(n, 0) AS launches FROM cal LEFT JOIN counts USING (log_date)),
prev AS (SELECT *, lag(launches) OVER (ORDER BY log_date) AS p FROM days)
SELECT log_date, launches,
       CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE CAST(round(CAST(100 * (launches - p) AS DECIMAL(38,10)) / p, 2) AS DOUBLE) END AS change_pct
FROM prev
