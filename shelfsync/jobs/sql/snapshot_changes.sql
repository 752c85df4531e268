WITH items AS (
    SELECT warehouse_id, snapshot_ts, article_id, stock_batch, qty FROM stock_submissions
    WHERE snapshot_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, snapshot_ts, article_id, stock_batch ORDER BY seq DESC) = 1
), snaps AS (
    SELECT warehouse_id, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY warehouse_id ORDER BY snapshot_ts) AS previous_ts
    FROM (SELECT DISTINCT warehouse_id, snapshot_ts FROM items)
), now_rows AS (
    SELECT s.*, i.article_id, i.stock_batch, i.qty FROM snaps s JOIN items i USING (warehouse_id, snapshot_ts)
), before_rows AS (
    SELECT s.*, i.article_id, i.stock_batch, i.qty FROM snaps s
    JOIN items i ON i.warehouse_id = s.warehouse_id AND i.snapshot_ts = s.previous_ts
), both_sides AS (
    SELECT coalesce(n.warehouse_id, b.warehouse_id) AS warehouse_id, coalesce(n.snapshot_ts, b.snapshot_ts) AS snapshot_ts,
           n.warehouse_id IS NOT NULL AS is_now, b.warehouse_id IS NOT NULL AS was_before,
           n.qty IS NOT DISTINCT FROM b.qty AS same
    FROM now_rows n FULL JOIN before_rows b ON n.warehouse_id = b.warehouse_id AND n.snapshot_ts = b.snapshot_ts
        AND n.article_id IS NOT DISTINCT FROM b.article_id AND n.stock_batch IS NOT DISTINCT FROM b.stock_batch
)
SELECT warehouse_id, snapshot_ts, s.previous_ts,
       count(*) FILTER (WHERE is_now AND NOT was_before) AS added,
       count(*) FILTER (WHERE was_before AND NOT is_now) AS removed,
       count(*) FILTER (WHERE is_now AND was_before AND NOT same) AS changed,
       count(*) FILTER (WHERE is_now AND was_before AND same) AS kept
FROM both_sides JOIN snaps s USING (warehouse_id, snapshot_ts) GROUP BY ALL
