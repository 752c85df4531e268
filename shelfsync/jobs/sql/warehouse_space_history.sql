WITH items AS (
    SELECT warehouse_id, snapshot_ts, article_id, stock_batch, arg_max(struct_pack(q := qty), seq).q AS qty
    FROM stock_submissions WHERE snapshot_ts IS NOT NULL GROUP BY ALL
), measured AS (
    SELECT i.*, (SELECT max(struct_pack(w := written_at, s := seq, v := coalesce(piece_volume, 0)))
                 FROM article_history h WHERE h.id = i.article_id AND h.written_at <= i.snapshot_ts) AS m
    FROM items i
)
SELECT warehouse_id, snapshot_ts, coalesce(sum(coalesce(qty, 0) * m.v), 0.0) AS space, count(*) FILTER (m IS NULL) AS unmeasured_count
FROM measured GROUP BY warehouse_id, snapshot_ts
