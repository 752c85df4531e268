WITH latest AS (
    SELECT warehouse_id, max(snapshot_ts) AS snapshot_ts
    FROM stock WHERE snapshot_ts IS NOT NULL GROUP BY warehouse_id
), totals AS (
    SELECT s.warehouse_id, s.article_id, s.snapshot_ts, coalesce(sum(s.qty), 0.0) AS qty
    FROM stock s JOIN latest l ON s.warehouse_id = l.warehouse_id AND s.snapshot_ts = l.snapshot_ts
    GROUP BY s.warehouse_id, s.article_id, s.snapshot_ts
), expected AS (
    SELECT t.warehouse_id, t.article_id, CAST(t.snapshot_ts AS DATE) AS stock_date, w.id AS warehouse, a.id AS article,
           CASE WHEN isnan(t.qty) OR trunc(t.qty) < -2147483648 OR trunc(t.qty) > 2147483647 THEN NULL
                ELSE CAST(trunc(t.qty) AS INTEGER) END AS expected
    FROM totals t JOIN dim_warehouse w ON w.xid = t.warehouse_id JOIN dim_article a ON a.xid = t.article_id
)
SELECT e.warehouse_id, e.article_id, e.stock_date, e.expected, f.volume AS fact_volume, f.article IS NOT NULL AS has_fact
FROM expected e LEFT JOIN warehouse_stock f
  ON f.stock_date = e.stock_date AND f.warehouse = e.warehouse AND f.article = e.article
WHERE f.article IS NULL OR e.expected IS DISTINCT FROM f.volume
