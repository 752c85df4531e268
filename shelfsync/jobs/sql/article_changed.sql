SELECT a.id AS xid,
  NOT (a.name IS NOT DISTINCT FROM d.name
   AND a.code IS NOT DISTINCT FROM d.code
   AND (CASE WHEN length(to_json(a.barcodes)::VARCHAR) > 10 THEN to_json(a.barcodes)::VARCHAR END) IS NOT DISTINCT FROM d.barcodes
   AND coalesce(a.package_rel, 0.0) IS NOT DISTINCT FROM d.package_rel
   AND round(CAST(coalesce(a.piece_volume, 0.0) AS VARCHAR)::DECIMAL(38,10), 3) IS NOT DISTINCT FROM
       round(CAST(d.piece_volume AS VARCHAR)::DECIMAL(38,10), 3)) AS changed
FROM article a JOIN dim_article d ON d.xid = a.id
