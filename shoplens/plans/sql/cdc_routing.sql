SELECT entry_id, CAST(pos AS INTEGER) AS pos,
       CASE WHEN table_name = 'order_info' THEN 'order' WHEN table_name = 'order_detail' THEN 'order_detail' ELSE 'user' END AS topic,
       ingest_ts, record
FROM feed_elements
WHERE (table_name = 'order_info' AND op = 'INSERT') OR (table_name = 'order_detail' AND op = 'INSERT')
   OR (table_name = 'user_info' AND op IN ('INSERT', 'UPDATE'))
