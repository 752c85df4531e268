WITH log AS (SELECT DISTINCT * FROM stock_submissions WHERE snapshot_ts IS NOT NULL),
snaps AS (SELECT warehouse_id, snapshot_ts, count(*) AS row_count FROM log GROUP BY warehouse_id, snapshot_ts)
SELECT s.warehouse_id, s.snapshot_ts, s.row_count FROM snaps s
LEFT JOIN checkpoints c ON c.name = s.warehouse_id
WHERE EXISTS (SELECT 1 FROM snaps n WHERE n.warehouse_id = s.warehouse_id AND n.snapshot_ts > s.snapshot_ts)
  AND (c.last_ts IS NULL OR s.snapshot_ts > c.last_ts)
