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
), resolved AS (
    SELECT st.stock_date, w.id AS warehouse, a.id AS article, st.volume
    FROM staged st JOIN dim_warehouse w ON w.xid = st.warehouse_id
                   JOIN dim_article a ON a.xid = st.article_id
), slices AS (
    SELECT DISTINCT CAST(p.snapshot_ts AS DATE) AS stock_date, w.id AS warehouse
    FROM pending p JOIN dim_warehouse w ON w.xid = p.warehouse_id
), vanished AS (
    SELECT f.* FROM warehouse_stock f
    JOIN slices s ON s.stock_date = f.stock_date AND s.warehouse = f.warehouse
    JOIN dim_article a ON a.id = f.article
    WHERE f.volume IS NOT NULL AND f.volume <> 0
      AND NOT EXISTS (SELECT 1 FROM resolved r WHERE r.stock_date = f.stock_date
                      AND r.warehouse = f.warehouse AND r.article = f.article)
)
SELECT coalesce(f.stock_date, r.stock_date) AS stock_date, coalesce(f.warehouse, r.warehouse) AS warehouse,
       coalesce(f.article, r.article) AS article,
       CASE WHEN f.stock_date IS NULL THEN r.volume
            WHEN r.stock_date IS NOT NULL AND f.volume IS NOT NULL AND r.volume IS NOT NULL AND f.volume <> r.volume THEN r.volume
            ELSE f.volume END AS volume,
       CASE WHEN f.stock_date IS NULL THEN 'insert'
            WHEN r.stock_date IS NOT NULL AND f.volume IS NOT NULL AND r.volume IS NOT NULL AND f.volume <> r.volume THEN 'update'
            ELSE 'unchanged' END AS action
FROM warehouse_stock f FULL OUTER JOIN resolved r
  ON f.stock_date = r.stock_date AND f.warehouse = r.warehouse AND f.article = r.article
