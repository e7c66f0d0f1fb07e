SELECT seq, json_extract_string(body, '$.mid') AS mid, json_extract_string(body, '$.uid') AS uid,
       json_extract_string(body, '$.appid') AS appid, json_extract_string(body, '$.area') AS area,
       json_extract_string(body, '$.os') AS os, json_extract_string(body, '$.evid') AS evid,
       json_extract_string(body, '$.pgid') AS pgid, json_extract_string(body, '$.npgid') AS npgid,
       json_extract_string(body, '$.itemid') AS itemid,
       json_extract_string(body, '$.type') AS log_type, epoch_ms(ingest_ts) AS ts, CAST(t AS DATE) AS log_date, strftime(t, '%H') AS log_hour
FROM logs_ok WHERE NOT coalesce(json_extract_string(body, '$.type') = 'startup', false)
