SELECT s.warehouse_id, s.article_id, s.stock_batch,
       coalesce(a.cts IS NOT NULL AND (s.snapshot_ts IS NULL OR a.cts > s.snapshot_ts), false) AS late
FROM stock s JOIN article a ON a.id = s.article_id
