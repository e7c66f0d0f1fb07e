, ol AS (SELECT l.id AS order_detail_id, l.order_id, o.id AS oid, trunc((epoch_us(l.ingest_ts) - epoch_us(o.ingest_ts)) / 1000)::BIGINT AS gap
         FROM lines_latest l LEFT JOIN valid_orders o ON l.order_id = o.id)
SELECT order_detail_id, order_id,
       CASE WHEN oid IS NULL THEN 'no_order' WHEN gap < -3600000 THEN 'too_early' ELSE 'too_late' END AS reason,
       CASE WHEN oid IS NULL THEN NULL ELSE gap END AS gap_ms
FROM ol WHERE oid IS NULL OR gap < -3600000 OR gap > 3600000
