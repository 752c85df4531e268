WITH latest AS (
    SELECT warehouse_id, max(snapshot_ts) AS latest_ts
    FROM stock WHERE snapshot_ts IS NOT NULL GROUP BY warehouse_id
)
SELECT l.warehouse_id, l.latest_ts, c.last_ts,
       CAST(floor((epoch_us(l.latest_ts) - epoch_us(c.last_ts)) / 1000000.0) AS BIGINT) AS lag_seconds,
       CASE WHEN c.name IS NULL THEN 'none' WHEN c.last_ts IS NULL THEN 'unset'
            WHEN c.last_ts < l.latest_ts THEN 'behind' WHEN c.last_ts = l.latest_ts THEN 'current'
            ELSE 'ahead' END AS status
FROM latest l LEFT JOIN checkpoints c ON c.name = l.warehouse_id
