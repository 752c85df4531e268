WITH log AS (SELECT DISTINCT * FROM stock_submissions)
SELECT warehouse_id, snapshot_ts, count(*) AS item_count, count(DISTINCT article_id) AS article_count,
       coalesce(sum(qty), 0.0) AS total_qty, count(*) FILTER (WHERE qty IS NULL) AS null_qty_count
FROM log GROUP BY warehouse_id, snapshot_ts
