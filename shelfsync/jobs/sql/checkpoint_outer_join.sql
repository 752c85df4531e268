WITH latest AS (
    SELECT warehouse_id, max(snapshot_ts) AS snapshot_ts
    FROM stock WHERE snapshot_ts IS NOT NULL GROUP BY warehouse_id
)
SELECT l.warehouse_id, l.snapshot_ts, c.name IS NOT NULL AS has_checkpoint, c.group_name, c.last_ts
FROM latest l LEFT JOIN checkpoints c ON c.name = l.warehouse_id
