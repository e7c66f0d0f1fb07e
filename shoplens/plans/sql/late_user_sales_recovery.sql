SELECT order_detail_id, order_id, user_id, sale_ts, trunc((epoch_us(user_first_seen) - epoch_us(sale_ts)) / 1000)::BIGINT AS user_lag_ms
FROM sale_wide WHERE user_first_seen > sale_ts
