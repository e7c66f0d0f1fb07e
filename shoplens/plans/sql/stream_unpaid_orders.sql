, paid AS (
  SELECT json_extract_string(record, '$.id') AS id, min(execute_ts) AS paid_at
  FROM (SELECT execute_ts, unnest(rows) AS record FROM feed_utc
        WHERE database = 'shop_db' AND entry_type = 'ROWDATA' AND table_name = 'order_info' AND op IN ('INSERT', 'UPDATE'))
  WHERE CASE WHEN json_valid(record) THEN json_extract_string(record, '$.order_status') = '1002' ELSE false END
  GROUP BY 1
),
timed AS (
  SELECT id, user_id, total_amount, CASE WHEN regexp_full_match(expire_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(expire_time, '%Y-%m-%d %H:%M:%S') END AS expires
  FROM valid_orders
)
SELECT t.id AS order_id, user_id, total_amount, expires AS expire_time, paid_at
FROM timed t LEFT JOIN paid p ON t.id = p.id
WHERE expires < (SELECT max(ingest_ts) FROM feed_utc) AND (paid_at IS NULL OR paid_at > expires)
