WITH latest AS (
    SELECT warehouse_id, max(snapshot_ts) AS snapshot_ts
    FROM stock WHERE snapshot_ts IS NOT NULL GROUP BY warehouse_id
), pending AS (
    SELECT l.warehouse_id, l.snapshot_ts
    FROM latest l LEFT JOIN checkpoints c ON c.name = l.warehouse_id
    WHERE c.name IS NULL OR c.last_ts IS NULL OR c.last_ts < l.snapshot_ts
), inserted AS (
    SELECT w.id AS xid, w.name, w.code FROM pending p JOIN warehouse w ON w.id = p.warehouse_id
    WHERE p.warehouse_id NOT IN (SELECT xid FROM dim_warehouse)
)
SELECT id, xid, name, code, 'unchanged' AS action FROM dim_warehouse
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM dim_warehouse) + row_number() OVER (ORDER BY xid) AS id,
       xid, name, code, 'insert' AS action
FROM inserted
