, b AS (SELECT *, seq // 1000 AS batch_id, min(seq // 1000) OVER (PARTITION BY log_date, mid) AS first_batch FROM launches)
SELECT batch_id, count(*) AS launches, count(*) FILTER (WHERE batch_id = first_batch) AS unseen,
       count(DISTINCT (log_date, mid)) FILTER (WHERE batch_id = first_batch) AS new_devices
FROM b GROUP BY batch_id
