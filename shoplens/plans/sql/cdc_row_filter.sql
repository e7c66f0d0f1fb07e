SELECT entry_id, ingest_ts, table_name, op, CAST(len(rows) AS INTEGER) AS row_count FROM feed_entries
