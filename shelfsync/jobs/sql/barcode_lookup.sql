SELECT DISTINCT barcode, id AS article_id
FROM (SELECT id, unnest(barcodes) AS barcode FROM article) WHERE barcode IS NOT NULL
