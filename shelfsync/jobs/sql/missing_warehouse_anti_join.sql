WITH latest AS (
    SELECT warehouse_id, max(snapshot_ts) AS snapshot_ts
    FROM stock WHERE snapshot_ts IS NOT NULL GROUP BY warehouse_id
), pending AS (
    SELECT l.warehouse_id, l.snapshot_ts
    FROM latest l LEFT JOIN checkpoints c ON c.name = l.warehouse_id
    WHERE c.name IS NULL OR c.last_ts IS NULL OR c.last_ts < l.snapshot_ts
) SELECT * FROM pending WHERE warehouse_id NOT IN (SELECT xid FROM dim_warehouse)
