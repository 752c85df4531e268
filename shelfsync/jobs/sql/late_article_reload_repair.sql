WITH mark AS (
    SELECT (SELECT max(last_ts) FROM checkpoints WHERE name = 'Article') AS m
), delta AS (
    SELECT a.* FROM article a, mark
    WHERE (mark.m IS NULL) OR (a.ts IS NOT NULL AND a.ts > mark.m)
), inserted AS (
    SELECT id FROM delta WHERE id NOT IN (SELECT xid FROM dim_article)
), latest AS (
    SELECT warehouse_id, max(snapshot_ts) AS snapshot_ts
    FROM stock WHERE snapshot_ts IS NOT NULL GROUP BY warehouse_id
), hit AS (
    SELECT DISTINCT s.warehouse_id FROM stock s JOIN latest l
      ON s.warehouse_id = l.warehouse_id AND s.snapshot_ts = l.snapshot_ts
    WHERE s.article_id IN (SELECT id FROM inserted)
)
SELECT * FROM checkpoints WHERE name NOT IN (SELECT warehouse_id FROM hit)
