WITH log AS (
    SELECT * FROM stock_submissions WHERE snapshot_ts IS NOT NULL
), listed AS (
    SELECT warehouse_id, article_id, stock_batch, snapshot_ts, qty FROM log
    WHERE article_id IS NOT NULL AND stock_batch IS NOT NULL AND stock_batch <> ''
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, article_id, stock_batch, snapshot_ts ORDER BY seq DESC) = 1
), latest AS (
    SELECT warehouse_id, max(snapshot_ts) AS latest_ts FROM log GROUP BY warehouse_id
), spans AS (
    SELECT article_id, stock_batch, warehouse_id, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts,
           count(*) AS snapshot_count
    FROM listed GROUP BY ALL
)
SELECT s.article_id, s.stock_batch, s.warehouse_id, s.first_ts, s.last_ts, s.snapshot_count,
       CASE WHEN n.snapshot_ts IS NULL THEN 0.0 ELSE n.qty END AS qty_left
FROM spans s JOIN latest l USING (warehouse_id)
LEFT JOIN listed n ON n.warehouse_id = s.warehouse_id AND n.article_id = s.article_id
    AND n.stock_batch = s.stock_batch AND n.snapshot_ts = l.latest_ts
