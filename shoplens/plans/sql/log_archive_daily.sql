SELECT seq, ingest_ts, CAST(ingest_ts AS DATE) AS dt, body AS line FROM logs_utc
