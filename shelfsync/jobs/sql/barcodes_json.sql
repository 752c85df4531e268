SELECT id, CASE WHEN length(to_json(barcodes)::VARCHAR) > 10 THEN to_json(barcodes)::VARCHAR END AS barcodes FROM article
