SELECT warehouse_id, article_id, stock_batch, CAST(snapshot_ts AS DATE) AS stock_date FROM stock WHERE snapshot_ts IS NOT NULL
