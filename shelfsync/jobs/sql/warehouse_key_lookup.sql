SELECT s.warehouse_id, d.id AS warehouse
FROM (SELECT DISTINCT warehouse_id FROM stock) s LEFT JOIN dim_warehouse d ON d.xid = s.warehouse_id
