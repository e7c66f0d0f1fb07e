SELECT entry_id, pos, ingest_ts, id, order_id, sku_id, sku_name, img_url, order_price, sku_num FROM line_images WHERE id IS NOT NULL
