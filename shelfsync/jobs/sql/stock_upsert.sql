WITH candidates AS (
    SELECT warehouse_id, article_id, stock_batch, qty, snapshot_ts, 0 AS src, NULL::BIGINT AS seq FROM stock
    UNION ALL
    SELECT warehouse_id, article_id, stock_batch, qty, snapshot_ts, 1, seq FROM stock_submissions
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id, article_id, stock_batch
                                 ORDER BY snapshot_ts DESC NULLS LAST, src DESC, seq DESC NULLS LAST) AS rn
    FROM candidates
)
SELECT warehouse_id, article_id, stock_batch, qty, snapshot_ts FROM ranked WHERE rn = 1
