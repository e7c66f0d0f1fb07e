SELECT entry_id, count(*) AS copies, count(DISTINCT (log_file, log_pos, execute_ts, ingest_ts, database, table_name, entry_type, op, rows)) = 1 AS identical,
       arg_min(table_name, (ingest_ts, log_file, log_pos)) AS table_name, arg_min(op, (ingest_ts, log_file, log_pos)) AS op
FROM feed_utc GROUP BY entry_id HAVING count(*) >= 2
