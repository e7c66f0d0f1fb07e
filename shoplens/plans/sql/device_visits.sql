, records AS (
  SELECT ingest_ts, json_extract_string(body, '$.mid') AS mid, nullif(json_extract_string(body, '$.uid'), '') AS uid,
         coalesce(json_extract_string(body, '$.type') = 'startup', false) AS launch, json_extract_string(body, '$.evid') AS evid
  FROM logs_ok
  WHERE coalesce(json_type(body, '$.mid') = 'VARCHAR' AND length(json_extract_string(body, '$.mid')) > 0, false)
),
marked AS (
  SELECT *, coalesce(epoch_us(ingest_ts) - epoch_us(lag(ingest_ts) OVER (PARTITION BY mid ORDER BY ingest_ts)) > 1800000000, false) AS first
  FROM records
),
numbered AS (SELECT *, sum(CAST(first AS INTEGER)) OVER (PARTITION BY mid ORDER BY ingest_ts) AS visit FROM marked)
SELECT mid, min(ingest_ts) AS visit_start, max(ingest_ts) AS visit_end, count(*) FILTER (WHERE launch) AS launches,
       count(*) FILTER (WHERE NOT launch) AS actions, count(DISTINCT uid) AS accounts,
       coalesce(bool_or(evid = 'clickItem' AND NOT launch), false) AS clicked,
       coalesce(bool_or(evid = 'addCart' AND NOT launch), false) AS carted,
       coalesce(bool_or(evid = 'coupon' AND NOT launch), false) AS claimed
FROM numbered GROUP BY mid, visit
