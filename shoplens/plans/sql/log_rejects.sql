SELECT seq, ingest_ts, collector, body, 'body is not a single JSON object' AS reason FROM logs_utc
WHERE NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
