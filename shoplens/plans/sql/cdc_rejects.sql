SELECT entry_id, CAST(pos AS INTEGER) AS pos, table_name, op, record FROM feed_elements
WHERE NOT CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END
