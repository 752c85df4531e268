WITH mark AS (
    SELECT (SELECT max(last_ts) FROM checkpoints WHERE name = 'Article') AS m
), delta AS (
    SELECT a.* FROM article a, mark
    WHERE (mark.m IS NULL) OR (a.ts IS NOT NULL AND a.ts > mark.m)
), known_articles AS (
    SELECT xid FROM dim_article UNION SELECT id FROM delta
), inserted AS (
    SELECT id FROM delta WHERE id NOT IN (SELECT xid FROM dim_article)
), latest AS (
    SELECT warehouse_id, max(snapshot_ts) AS snapshot_ts
    FROM stock WHERE snapshot_ts IS NOT NULL GROUP BY warehouse_id
), hit AS (
    SELECT DISTINCT s.warehouse_id FROM stock s JOIN latest l
      ON s.warehouse_id = l.warehouse_id AND s.snapshot_ts = l.snapshot_ts
    WHERE s.article_id IN (SELECT id FROM inserted)
), marks AS (
    SELECT * FROM checkpoints WHERE name NOT IN (SELECT warehouse_id FROM hit)
), pending AS (
    SELECT l.warehouse_id, l.snapshot_ts
    FROM latest l LEFT JOIN marks c ON c.name = l.warehouse_id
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
), unknown AS (
    SELECT p.* FROM pending p
    WHERE p.warehouse_id NOT IN (SELECT xid FROM dim_warehouse) AND p.warehouse_id NOT IN (SELECT id FROM warehouse)
), bad AS (
    SELECT p.* FROM pending p
    WHERE p.warehouse_id NOT IN (SELECT warehouse_id FROM unknown)
      AND EXISTS (SELECT 1 FROM staged s WHERE s.warehouse_id = p.warehouse_id AND s.volume IS NULL)
), accepted AS (
    SELECT p.* FROM pending p
    WHERE p.warehouse_id NOT IN (SELECT warehouse_id FROM unknown)
      AND p.warehouse_id NOT IN (SELECT warehouse_id FROM bad)
), facts_x AS (
    SELECT f.stock_date, w.xid AS warehouse_id, a.xid AS article_id, f.volume
    FROM warehouse_stock f JOIN dim_warehouse w ON w.id = f.warehouse JOIN dim_article a ON a.id = f.article
), incoming AS (
    SELECT s.stock_date, s.warehouse_id, s.article_id, s.volume
    FROM staged s JOIN accepted a ON a.warehouse_id = s.warehouse_id
    WHERE s.article_id IN (SELECT xid FROM known_articles)
), slices AS (
    SELECT CAST(snapshot_ts AS DATE) AS stock_date, warehouse_id FROM accepted
), zeroed AS (
    SELECT f.stock_date, f.warehouse_id, f.article_id FROM facts_x f
    JOIN slices s ON s.stock_date = f.stock_date AND s.warehouse_id = f.warehouse_id
    WHERE f.volume IS NOT NULL AND f.volume <> 0
      AND NOT EXISTS (SELECT 1 FROM incoming i WHERE i.stock_date = f.stock_date
                      AND i.warehouse_id = f.warehouse_id AND i.article_id = f.article_id)
)
SELECT coalesce(f.stock_date, i.stock_date) AS stock_date,
       coalesce(f.warehouse_id, i.warehouse_id) AS warehouse_id,
       coalesce(f.article_id, i.article_id) AS article_id,
       CASE WHEN f.stock_date IS NULL THEN i.volume
            WHEN i.stock_date IS NOT NULL AND f.volume IS NOT NULL AND i.volume IS NOT NULL
                 AND f.volume <> i.volume THEN i.volume
            WHEN z.article_id IS NOT NULL THEN 0
            ELSE f.volume END AS volume,
       CASE WHEN f.stock_date IS NULL THEN 'insert'
            WHEN i.stock_date IS NOT NULL AND f.volume IS NOT NULL AND i.volume IS NOT NULL
                 AND f.volume <> i.volume THEN 'update'
            WHEN z.article_id IS NOT NULL THEN 'zero'
            ELSE 'unchanged' END AS action
FROM facts_x f
FULL OUTER JOIN incoming i
  ON f.stock_date = i.stock_date AND f.warehouse_id = i.warehouse_id AND f.article_id = i.article_id
LEFT JOIN zeroed z
  ON z.stock_date = f.stock_date AND z.warehouse_id = f.warehouse_id AND z.article_id = f.article_id
