SELECT CAST(t AS DATE) AS dt,
       CASE WHEN coalesce(json_extract_string(body, '$.type') = 'startup', false) THEN 'start' ELSE 'event' END AS topic,
       count(*) AS records
FROM logs_ok GROUP BY ALL
