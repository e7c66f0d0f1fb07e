SELECT entry_id, pos, ingest_ts, id, province_id, consignee, consignee_tel, order_status, payment_way, user_id,
       total_amount, create_time, parent_order_id, trade_body
FROM order_images WHERE id IS NOT NULL
