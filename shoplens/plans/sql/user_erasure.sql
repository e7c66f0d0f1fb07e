, user_rows AS (
  SELECT execute_ts, entry_id, op, generate_subscripts(rows, 1) AS pos, unnest(rows) AS record
  FROM feed_entries WHERE table_name = 'user_info' AND op IN ('INSERT', 'UPDATE', 'DELETE')
),
good_rows AS (
  SELECT *, json_extract_string(record, '$.id') AS id FROM user_rows
  WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END
),
gone AS (
  SELECT id FROM good_rows WHERE id <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY execute_ts DESC, entry_id DESC, pos DESC) = 1 AND op = 'DELETE'
)
SELECT o.id, CASE WHEN g.id IS NULL THEN user_id END AS user_id, CASE WHEN g.id IS NULL THEN consignee END AS consignee,
       CASE WHEN g.id IS NULL AND consignee_tel IS NOT NULL THEN substr(consignee_tel, 1, 4) || '*******' END AS consignee_tel,
       CASE WHEN g.id IS NULL THEN order_comment END AS order_comment,
       CASE WHEN g.id IS NULL THEN delivery_address END AS delivery_address,
       total_amount, create_date, g.id IS NOT NULL AS erased
FROM valid_orders o LEFT JOIN gone g ON o.user_id = g.id
