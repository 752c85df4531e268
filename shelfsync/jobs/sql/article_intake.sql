WITH uploads AS (
    SELECT DISTINCT ON (seq) * FROM article_submissions
), last_item AS (
    SELECT * FROM uploads QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), first_item AS (
    SELECT id, received_at FROM uploads QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), newest AS (
    SELECT id, max(received_at) AS newest_at FROM uploads GROUP BY id
)
SELECT id, name, code, barcodes, piece_volume, package_rel, cts, ts, 'unchanged' AS action
FROM article WHERE id NOT IN (SELECT id FROM uploads)
UNION ALL
SELECT l.id, l.name, l.code, l.barcodes, l.piece_volume, l.package_rel, a.cts,
       CASE WHEN a.ts > n.newest_at THEN a.ts ELSE n.newest_at END, 'update'
FROM last_item l JOIN article a USING (id) JOIN newest n USING (id)
UNION ALL
SELECT l.id, l.name, l.code, l.barcodes, l.piece_volume, l.package_rel, f.received_at, n.newest_at, 'insert'
FROM last_item l JOIN first_item f USING (id) JOIN newest n USING (id) WHERE l.id NOT IN (SELECT id FROM article)
