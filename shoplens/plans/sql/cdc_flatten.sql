SELECT entry_id, CAST(pos AS INTEGER) AS pos, table_name, op, ingest_ts, json_extract_string(record, '$.id') AS row_id,
       CAST(len(json_keys(record)) AS INTEGER) AS n_columns
FROM parsed_elements
