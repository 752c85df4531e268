WITH RECURSIVE current AS (
    SELECT id, barcodes FROM article WHERE id NOT IN (SELECT id FROM article_submissions)
    UNION ALL
    SELECT id, barcodes FROM (SELECT * FROM article_submissions QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
), carriers AS (
    SELECT DISTINCT id, barcode FROM (SELECT id, unnest(barcodes) AS barcode FROM current) WHERE barcode <> ''
), links AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM carriers a JOIN carriers b USING (barcode) WHERE a.id <> b.id
), reach AS (
    SELECT a AS id, a AS other FROM links
    UNION
    SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.other
), groups AS (
    SELECT id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id
)
, survivors AS (
    SELECT d.id, first_value(d.id) OVER (PARTITION BY group_id ORDER BY d.xid, d.id) AS survivor
    FROM dim_article d JOIN groups g ON g.id = d.xid
)
SELECT stock_date, warehouse, coalesce(survivor, article) AS article,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS fact_count
FROM warehouse_stock f LEFT JOIN survivors s ON s.id = f.article
GROUP BY ALL
