SELECT warehouse_id, max(snapshot_ts) AS snapshot_ts FROM stock WHERE snapshot_ts IS NOT NULL GROUP BY warehouse_id
