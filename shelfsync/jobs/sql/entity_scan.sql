SELECT warehouse_id, article_id, stock_batch, qty, snapshot_ts FROM stock
