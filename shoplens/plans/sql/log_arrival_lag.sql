, lagged AS (
  SELECT collector, CAST(ingest_ts AS DATE) AS dt,
         epoch_ms(max(ingest_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - epoch_ms(ingest_ts) AS lag_ms
  FROM logs_utc
)
SELECT collector, dt, count(*) AS records, count(*) FILTER (WHERE lag_ms > 0) AS late_rows, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (WHERE lag_ms > 90000000) AS over_25h
FROM lagged GROUP BY ALL
