, payment_images AS (
  SELECT json_extract_string(record, '$.id') AS id, json_extract_string(record, '$.order_id') AS order_id, entry_id, pos,
         CASE WHEN regexp_full_match(json_extract_string(record, '$.total_amount'), '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(trim(json_extract_string(record, '$.total_amount')) AS DECIMAL(18,2)) END AS amount
  FROM parsed_elements WHERE table_name = 'payment_info' AND op = 'INSERT'
),
payments AS (
  SELECT order_id, count(*) AS payments, coalesce(sum(amount), 0) AS paid FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, pos DESC) AS rn
    FROM payment_images WHERE id <> '' AND order_id <> '') WHERE rn = 1 GROUP BY 1
),
marked AS (
  SELECT DISTINCT json_extract_string(record, '$.id') AS id FROM parsed_elements
  WHERE table_name = 'order_info' AND op IN ('INSERT', 'UPDATE') AND json_extract_string(record, '$.order_status') = '1002'
),
both_sides AS (
  SELECT coalesce(o.id, p.order_id) AS order_id, o.total_amount AS amount, coalesce(payments, 0) AS payments, coalesce(paid, 0) AS paid
  FROM valid_orders o FULL JOIN payments p ON o.id = p.order_id
)
SELECT order_id, CAST(amount AS DOUBLE) AS order_amount, payments, CAST(paid AS DOUBLE) AS paid_amount, m.id IS NOT NULL AS marked_paid,
       CASE WHEN amount IS NULL THEN 'no_order'
            WHEN payments = 0 AND m.id IS NULL THEN 'open'
            WHEN payments = 0 THEN 'payment_missing'
            WHEN paid <> amount THEN 'amount_differs'
            WHEN m.id IS NULL THEN 'not_marked'
            ELSE 'ok' END AS finding
FROM both_sides b LEFT JOIN marked m ON b.order_id = m.id
