SELECT seq, epoch_ms(ingest_ts) AS ts,
       CASE WHEN json_type(body, '$.ts') IS NOT NULL AND json_type(body, '$.ts') <> 'NULL' THEN json_extract_string(body, '$.ts') END AS client_ts,
       json_type(body, '$.ts') IS NOT NULL AS had_client_ts
FROM logs_ok
