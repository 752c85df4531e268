WITH latest AS (
    SELECT warehouse_id, max(snapshot_ts) AS snapshot_ts
    FROM stock WHERE snapshot_ts IS NOT NULL GROUP BY warehouse_id
), pending AS (
    SELECT l.warehouse_id, l.snapshot_ts
    FROM latest l LEFT JOIN checkpoints c ON c.name = l.warehouse_id
    WHERE c.name IS NULL OR c.last_ts IS NULL OR c.last_ts < l.snapshot_ts
), slice AS (
    SELECT s.* FROM stock s JOIN pending p
      ON s.warehouse_id = p.warehouse_id AND s.snapshot_ts = p.snapshot_ts
), totals AS (
    SELECT warehouse_id, snapshot_ts, article_id,
           coalesce(sum(qty), 0.0) AS qty, count(*) AS batch_count
    FROM slice GROUP BY warehouse_id, snapshot_ts, article_id
), staged AS (
    SELECT warehouse_id, article_id, CAST(snapshot_ts AS DATE) AS stock_date, snapshot_ts,
           CASE WHEN isnan(qty) OR trunc(qty) < -2147483648 OR trunc(qty) > 2147483647 THEN NULL
                ELSE CAST(trunc(qty) AS INTEGER) END AS volume
    FROM totals
) SELECT warehouse_id, article_id, stock_batch, qty, snapshot_ts FROM slice
