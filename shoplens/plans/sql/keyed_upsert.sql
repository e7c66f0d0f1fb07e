, routed AS (
  SELECT CASE WHEN table_name = 'order_info' THEN 'order' WHEN table_name = 'order_detail' THEN 'order_detail' ELSE 'user' END AS topic,
         json_extract_string(record, '$.id') AS id, entry_id, CAST(pos AS INTEGER) AS pos, record
  FROM parsed_elements
  WHERE ((table_name = 'order_info' AND op = 'INSERT') OR (table_name = 'order_detail' AND op = 'INSERT')
         OR (table_name = 'user_info' AND op IN ('INSERT', 'UPDATE')))
    AND length(json_extract_string(record, '$.id')) > 0
)
SELECT topic, id, entry_id, pos, record, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, id ORDER BY entry_id DESC, pos DESC) AS rn,
         count(*) OVER (PARTITION BY topic, id) AS versions
  FROM routed) WHERE rn = 1
