WITH mark AS (
    SELECT (SELECT max(last_ts) FROM checkpoints WHERE name = 'Article') AS m
), delta AS (
    SELECT a.* FROM article a, mark
    WHERE (mark.m IS NULL) OR (a.ts IS NOT NULL AND a.ts > mark.m)
), vals AS (
    SELECT id AS xid, name, code,
           CASE WHEN length(to_json(barcodes)::VARCHAR) > 10 THEN to_json(barcodes)::VARCHAR END AS barcodes,
           coalesce(package_rel, 0.0) AS package_rel, coalesce(piece_volume, 0.0) AS piece_volume,
           cts AS device_cts
    FROM delta
), judged AS (
    SELECT d.*, v.xid AS v_xid, v.name AS v_name, v.code AS v_code, v.barcodes AS v_barcodes,
           v.package_rel AS v_package_rel, v.piece_volume AS v_piece_volume, v.device_cts AS v_device_cts,
           v.xid IS NOT NULL AND NOT (
               v.name IS NOT DISTINCT FROM d.name
               AND v.code IS NOT DISTINCT FROM d.code
               AND v.barcodes IS NOT DISTINCT FROM d.barcodes
               AND v.package_rel IS NOT DISTINCT FROM d.package_rel
               AND round(CAST(v.piece_volume AS VARCHAR)::DECIMAL(38,10), 3) IS NOT DISTINCT FROM
                   round(CAST(d.piece_volume AS VARCHAR)::DECIMAL(38,10), 3)) AS changed
    FROM dim_article d LEFT JOIN vals v ON v.xid = d.xid
)
SELECT id, xid,
       CASE WHEN changed THEN v_name ELSE name END AS name,
       CASE WHEN changed THEN v_code ELSE code END AS code,
       CASE WHEN changed THEN v_barcodes ELSE barcodes END AS barcodes,
       CASE WHEN changed THEN v_package_rel ELSE package_rel END AS package_rel,
       CASE WHEN changed THEN v_piece_volume ELSE piece_volume END AS piece_volume,
       CASE WHEN changed THEN v_device_cts ELSE device_cts END AS device_cts,
       CASE WHEN changed THEN 'update' ELSE 'unchanged' END AS action
FROM judged
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM dim_article) + row_number() OVER (ORDER BY xid) AS id,
       xid, name, code, barcodes, package_rel, piece_volume, device_cts, 'insert' AS action
FROM vals WHERE xid NOT IN (SELECT xid FROM dim_article)
