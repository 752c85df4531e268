WITH snaps AS (
    SELECT DISTINCT warehouse_id, snapshot_ts FROM stock_submissions WHERE snapshot_ts IS NOT NULL
)
SELECT warehouse_id, snapshot_ts,
       lag(snapshot_ts) OVER (PARTITION BY warehouse_id ORDER BY snapshot_ts) AS previous_ts,
       (epoch_us(snapshot_ts) - epoch_us(lag(snapshot_ts) OVER (PARTITION BY warehouse_id ORDER BY snapshot_ts)))
           / 1000000.0 AS gap_seconds
FROM snaps
