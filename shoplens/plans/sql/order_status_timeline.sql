, images AS (
  SELECT execute_ts, op, unnest(rows) AS record FROM feed_utc
  WHERE database = 'shop_db' AND entry_type = 'ROWDATA' AND table_name = 'order_info' AND op IN ('INSERT', 'UPDATE')
),
good AS (SELECT * FROM images WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END),
times AS (
  SELECT nullif(json_extract_string(record, '$.id'), '') AS order_id,
         min(execute_ts) FILTER (WHERE op = 'UPDATE' AND json_extract_string(record, '$.order_status') = '1002') AS paid_at,
         min(execute_ts) FILTER (WHERE op = 'UPDATE' AND json_extract_string(record, '$.order_status') = '1004') AS shipped_at
  FROM good GROUP BY 1
)
SELECT order_id, paid_at, shipped_at, (epoch_us(shipped_at) - epoch_us(paid_at)) / 1000000 AS delay_s
FROM times WHERE order_id IS NOT NULL
