SELECT body, json_extract_string(body, '$.mid') AS mid, count(*) AS copies, min(seq) AS first_seq,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM logs_ok GROUP BY body HAVING count(*) >= 2
