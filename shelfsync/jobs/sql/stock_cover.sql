WITH items AS (
    SELECT warehouse_id, snapshot_ts, article_id, stock_batch, arg_max(struct_pack(q := qty), seq).q AS qty
    FROM stock_submissions WHERE snapshot_ts IS NOT NULL GROUP BY ALL
), snaps AS (
    SELECT DISTINCT warehouse_id, snapshot_ts FROM items
), listed AS (
    SELECT DISTINCT warehouse_id, article_id FROM items WHERE article_id IS NOT NULL
), totals AS (
    SELECT warehouse_id, snapshot_ts, article_id, greatest(coalesce(CAST(sum(qty) AS DECIMAL(18, 3)), 0), 0) AS stock
    FROM items GROUP BY ALL
), series AS (
    -- every listed article at every snapshot of its warehouse
    SELECT warehouse_id, article_id, snapshot_ts, coalesce(stock, 0) AS stock,
           greatest(lag(coalesce(stock, 0)) OVER (PARTITION BY warehouse_id, article_id ORDER BY snapshot_ts) - coalesce(stock, 0), 0) AS fall
    FROM listed JOIN snaps USING (warehouse_id) LEFT JOIN totals USING (warehouse_id, article_id, snapshot_ts)
), used AS (
    SELECT warehouse_id, article_id, CAST(arg_max(stock, snapshot_ts) AS DOUBLE) AS stock,
           CAST(coalesce(sum(fall), 0) AS DOUBLE) / nullif((epoch_us(max(snapshot_ts)) - epoch_us(min(snapshot_ts))) / 86400e6, 0) AS daily_use
    FROM series GROUP BY ALL
)
SELECT warehouse_id, article_id, stock, daily_use, stock / nullif(daily_use, 0) AS days_left FROM used
