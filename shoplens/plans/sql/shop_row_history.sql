WITH elements AS (
  SELECT entry_id, execute_ts, table_name, op, generate_subscripts(rows, 1) AS pos, unnest(rows) AS record
  FROM feed_entries WHERE op IN ('INSERT', 'UPDATE', 'DELETE')),
versions AS (
  SELECT *, json_extract_string(record, '$.id') AS id FROM elements
  WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' AND length(json_extract_string(record, '$.id')) > 0 ELSE false END),
numbered AS (
  SELECT *, row_number() OVER w AS version, lead(execute_ts) OVER w AS valid_to, coalesce(lag(record) OVER w, '{}') AS earlier
  FROM versions WINDOW w AS (PARTITION BY table_name, id ORDER BY execute_ts, entry_id, pos)),
fields AS (
  SELECT table_name, id, version, k, record ->> ('$."' || k || '"') IS DISTINCT FROM earlier ->> ('$."' || k || '"') AS differs
  FROM (SELECT DISTINCT table_name, id, version, record, earlier, unnest(list_concat(json_keys(record), json_keys(earlier))) AS k FROM numbered))
SELECT n.table_name, n.id, n.version, op, execute_ts AS valid_from, valid_to, valid_to IS NULL AND op <> 'DELETE' AS is_current,
       coalesce(changed, []) AS changed, record
FROM numbered n LEFT JOIN (
  SELECT table_name, id, version, list(k ORDER BY k) AS changed FROM fields WHERE differs GROUP BY ALL) USING (table_name, id, version)
