, split AS (SELECT (min(seq) + max(seq)) // 2 AS s FROM logs_utc),
fresh AS (SELECT l.* FROM launches l, split WHERE l.seq >= split.s),
seen AS (SELECT DISTINCT log_date, mid FROM launches l, split WHERE l.seq < split.s),
ranked AS (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ingest_ts, seq) AS r FROM fresh
           WHERE (log_date, mid) NOT IN (SELECT (log_date, mid) FROM seen))
SELECT log_date, mid, seq, epoch_ms(ingest_ts) AS ts FROM ranked WHERE r = 1
