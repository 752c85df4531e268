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
), unknown AS (
    SELECT p.* FROM pending p
    WHERE p.warehouse_id NOT IN (SELECT xid FROM dim_warehouse) AND p.warehouse_id NOT IN (SELECT id FROM warehouse)
), bad AS (
    SELECT p.* FROM pending p
    WHERE p.warehouse_id NOT IN (SELECT warehouse_id FROM unknown)
      AND EXISTS (SELECT 1 FROM staged s WHERE s.warehouse_id = p.warehouse_id AND s.volume IS NULL)
), accepted AS (
    SELECT p.* FROM pending p
    WHERE p.warehouse_id NOT IN (SELECT warehouse_id FROM unknown) AND p.warehouse_id NOT IN (SELECT warehouse_id FROM bad)
)
SELECT warehouse_id, snapshot_ts, NULL::VARCHAR AS article_id, 'unknown_warehouse' AS reason FROM unknown
UNION ALL
SELECT warehouse_id, snapshot_ts, NULL::VARCHAR, 'volume_out_of_range' FROM bad
UNION ALL
SELECT s.warehouse_id, s.snapshot_ts, s.article_id,
       CASE WHEN s.article_id IS NULL THEN 'null_article' ELSE 'unknown_article' END
FROM staged s JOIN accepted a ON a.warehouse_id = s.warehouse_id
WHERE s.article_id IS NULL OR s.article_id NOT IN (SELECT xid FROM dim_article)
