WITH late AS (
    SELECT s.warehouse_id, s.article_id, s.stock_batch, s.snapshot_ts, a.cts
    FROM stock s JOIN article a ON a.id = s.article_id
    WHERE a.cts IS NOT NULL AND (s.snapshot_ts IS NULL OR s.snapshot_ts < a.cts)
), summary AS (
    SELECT warehouse_id, count(*) AS late_count, max(snapshot_ts) AS snapshot_ts
    FROM late GROUP BY warehouse_id
), stale AS (
    SELECT s.warehouse_id, s.late_count, s.snapshot_ts, c.last_ts
    FROM summary s JOIN checkpoints c ON c.name = s.warehouse_id
    WHERE s.snapshot_ts IS NOT NULL AND (c.last_ts IS NULL OR c.last_ts < s.snapshot_ts)
) SELECT * FROM late
