WITH log AS (
    SELECT DISTINCT seq, warehouse_id, article_id, stock_batch, qty, snapshot_ts
    FROM stock_submissions WHERE snapshot_ts IS NOT NULL
), runs AS (
    -- a sync at every midnight exports the latest snapshot since the one before
    SELECT warehouse_id, max(snapshot_ts) AS snapshot_ts FROM log
    GROUP BY warehouse_id, ceil(epoch_us(snapshot_ts) / 86400000000.0)
), last_write AS (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id, snapshot_ts, article_id, stock_batch
                                 ORDER BY seq DESC) AS rn
    FROM log SEMI JOIN runs USING (warehouse_id, snapshot_ts)
), snaps AS (
    SELECT warehouse_id, snapshot_ts, article_id, coalesce(sum(qty), 0.0) AS qty
    FROM last_write WHERE rn = 1
    GROUP BY warehouse_id, snapshot_ts, article_id
), vols AS (
    SELECT s.snapshot_ts, s.article_id, w.id AS warehouse, CAST(s.snapshot_ts AS DATE) AS stock_date,
           CASE WHEN isnan(s.qty) OR trunc(s.qty) < -2147483648 OR trunc(s.qty) > 2147483647 THEN NULL
                ELSE CAST(trunc(s.qty) AS INTEGER) END AS volume
    FROM snaps s JOIN dim_warehouse w ON w.xid = s.warehouse_id
), valid AS (
    -- a snapshot with any out-of-range volume is skipped whole
    SELECT warehouse, snapshot_ts, stock_date FROM vols
    GROUP BY warehouse, snapshot_ts, stock_date
    HAVING count(*) FILTER (WHERE volume IS NULL) = 0
), last_snap AS (
    -- within one date, the last applied snapshot decides what stays
    SELECT warehouse, stock_date, max(snapshot_ts) AS last_ts FROM valid GROUP BY warehouse, stock_date
), incoming AS (
    SELECT v.stock_date, v.warehouse, a.id AS article,
           max(CASE WHEN v.snapshot_ts = l.last_ts THEN 1 ELSE 0 END) AS in_last,
           max(CASE WHEN v.snapshot_ts = l.last_ts THEN v.volume END) AS last_volume
    FROM vols v
    JOIN valid x ON x.warehouse = v.warehouse AND x.snapshot_ts = v.snapshot_ts
    JOIN dim_article a ON a.xid = v.article_id
    JOIN last_snap l ON l.warehouse = v.warehouse AND l.stock_date = v.stock_date
    GROUP BY v.stock_date, v.warehouse, a.id
), stored AS (
    SELECT f.stock_date, f.warehouse, f.article, f.volume,
           f.article IN (SELECT id FROM dim_article) AS known
    FROM warehouse_stock f
    JOIN last_snap l ON l.warehouse = f.warehouse AND l.stock_date = f.stock_date
)
SELECT coalesce(s.stock_date, i.stock_date) AS stock_date,
       coalesce(s.warehouse, i.warehouse) AS warehouse,
       coalesce(s.article, i.article) AS article,
       CASE WHEN s.stock_date IS NOT NULL AND s.volume IS NULL THEN NULL  -- a stored null is never touched
            WHEN i.in_last = 1 THEN i.last_volume                          -- inserted or updated last
            WHEN i.in_last = 0 THEN 0                                      -- inserted earlier, then zeroed
            WHEN s.known THEN 0                                            -- stored, absent, zeroed
            ELSE s.volume END AS volume
FROM stored s
FULL OUTER JOIN incoming i
  ON s.stock_date = i.stock_date AND s.warehouse = i.warehouse AND s.article = i.article
UNION ALL
SELECT f.stock_date, f.warehouse, f.article, f.volume FROM warehouse_stock f
WHERE NOT EXISTS (SELECT 1 FROM last_snap l WHERE l.warehouse = f.warehouse AND l.stock_date = f.stock_date)
