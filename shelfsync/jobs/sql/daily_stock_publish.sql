WITH latest AS (
    SELECT warehouse_id, max(snapshot_ts) AS snapshot_ts
    FROM stock WHERE snapshot_ts IS NOT NULL GROUP BY warehouse_id
), pending AS (
    SELECT l.warehouse_id, l.snapshot_ts
    FROM latest l LEFT JOIN checkpoints c ON c.name = l.warehouse_id
    WHERE c.name IS NULL OR c.last_ts IS NULL OR c.last_ts < l.snapshot_ts
), totals AS (
    SELECT s.warehouse_id, s.snapshot_ts, s.article_id, coalesce(sum(s.qty), 0.0) AS qty
    FROM stock s JOIN pending p ON s.warehouse_id = p.warehouse_id AND s.snapshot_ts = p.snapshot_ts
    GROUP BY s.warehouse_id, s.snapshot_ts, s.article_id
), staged AS (
    SELECT warehouse_id, article_id, CAST(snapshot_ts AS DATE) AS stock_date,
           CASE WHEN isnan(qty) OR trunc(qty) < -2147483648 OR trunc(qty) > 2147483647 THEN NULL
                ELSE CAST(trunc(qty) AS INTEGER) END AS volume
    FROM totals
), accepted AS (
    SELECT p.warehouse_id, CAST(p.snapshot_ts AS DATE) AS stock_date, w.id AS warehouse
    FROM pending p JOIN dim_warehouse w ON w.xid = p.warehouse_id
    WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.warehouse_id = p.warehouse_id AND s.volume IS NULL)
), incoming AS (
    SELECT s.stock_date, a.warehouse, d.id AS article, s.volume
    FROM staged s JOIN accepted a ON a.warehouse_id = s.warehouse_id
    JOIN dim_article d ON d.xid = s.article_id
), facts AS (
    SELECT DISTINCT stock_date, warehouse, article, volume FROM warehouse_stock
), zeroed AS (
    SELECT f.stock_date, f.warehouse, f.article FROM facts f
    JOIN accepted a ON a.stock_date = f.stock_date AND a.warehouse = f.warehouse
    WHERE f.volume IS NOT NULL AND f.volume <> 0
      AND f.article IN (SELECT id FROM dim_article)
      AND NOT EXISTS (SELECT 1 FROM incoming i WHERE i.stock_date = f.stock_date
                      AND i.warehouse = f.warehouse AND i.article = f.article)
)
SELECT coalesce(f.stock_date, i.stock_date) AS stock_date,
       coalesce(f.warehouse, i.warehouse) AS warehouse,
       coalesce(f.article, i.article) AS article,
       CASE WHEN f.stock_date IS NULL THEN i.volume
            WHEN i.stock_date IS NOT NULL AND f.volume IS NOT NULL AND i.volume IS NOT NULL
                 AND f.volume <> i.volume THEN i.volume
            WHEN z.article IS NOT NULL THEN 0
            ELSE f.volume END AS volume
FROM facts f
FULL OUTER JOIN incoming i
  ON f.stock_date = i.stock_date AND f.warehouse = i.warehouse AND f.article = i.article
LEFT JOIN zeroed z
  ON z.stock_date = f.stock_date AND z.warehouse = f.warehouse AND z.article = f.article
