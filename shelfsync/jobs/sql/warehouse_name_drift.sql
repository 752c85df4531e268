SELECT d.xid, d.name AS dim_name, d.code AS dim_code, w.name AS source_name, w.code AS source_code
FROM dim_warehouse d JOIN warehouse w ON w.id = d.xid
WHERE d.name IS DISTINCT FROM w.name OR d.code IS DISTINCT FROM w.code
