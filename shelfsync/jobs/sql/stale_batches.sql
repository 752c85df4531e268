WITH latest AS (
    SELECT warehouse_id, max(snapshot_ts) AS latest_ts FROM stock GROUP BY warehouse_id
)
SELECT s.warehouse_id, s.article_id, s.stock_batch, s.snapshot_ts, l.latest_ts
FROM stock s JOIN latest l USING (warehouse_id)
WHERE s.snapshot_ts IS NOT NULL AND s.snapshot_ts < l.latest_ts
