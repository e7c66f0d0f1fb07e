, ol AS (SELECT l.id AS order_detail_id, l.order_id, o.ingest_ts AS order_ingest_ts, l.ingest_ts AS line_ingest_ts,
                trunc((epoch_us(l.ingest_ts) - epoch_us(o.ingest_ts)) / 1000)::BIGINT AS gap_ms
         FROM lines_latest l JOIN valid_orders o ON l.order_id = o.id)
SELECT * FROM ol WHERE gap_ms BETWEEN -3600000 AND 3600000
