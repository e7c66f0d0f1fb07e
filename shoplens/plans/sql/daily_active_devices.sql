SELECT log_date, mid, uid, json_extract_string(body, '$.appid') AS appid, json_extract_string(body, '$.area') AS area,
       json_extract_string(body, '$.os') AS os, json_extract_string(body, '$.ch') AS ch,
       json_extract_string(body, '$.type') AS type, json_extract_string(body, '$.vs') AS vs, log_hour, epoch_ms(ingest_ts) AS ts
FROM first_launch
