-- Every article against every snapshot of its warehouse; runs are numbered by the snapshots in stock before them.
WITH counted AS (
    SELECT * FROM stock_submissions WHERE snapshot_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, snapshot_ts, article_id, stock_batch ORDER BY seq DESC) = 1
), snaps AS (
    SELECT DISTINCT warehouse_id, snapshot_ts FROM counted
), stocked AS (
    SELECT DISTINCT warehouse_id, article_id, snapshot_ts FROM counted
    WHERE article_id IS NOT NULL AND qty > 0 AND NOT isnan(qty)
), grid AS (
    SELECT a.warehouse_id, a.article_id, s.snapshot_ts, k.snapshot_ts IS NOT NULL AS is_in
    FROM (SELECT DISTINCT warehouse_id, article_id FROM stocked) a JOIN snaps s USING (warehouse_id)
    LEFT JOIN stocked k ON k.warehouse_id = a.warehouse_id AND k.article_id = a.article_id AND k.snapshot_ts = s.snapshot_ts
), numbered AS (
    SELECT *, count(*) FILTER (WHERE is_in) OVER (PARTITION BY warehouse_id, article_id ORDER BY snapshot_ts) AS run,
           lag(snapshot_ts) OVER w AS before_ts, lead(snapshot_ts) OVER w AS after_ts
    FROM grid WINDOW w AS (PARTITION BY warehouse_id, article_id ORDER BY snapshot_ts)
)
SELECT warehouse_id, article_id, min(snapshot_ts) AS out_ts, min(before_ts) AS last_in_ts,
       arg_max(struct_pack(t := after_ts), snapshot_ts).t AS back_ts, count(*) AS snapshot_count
FROM numbered WHERE NOT is_in AND run > 0 GROUP BY warehouse_id, article_id, run
