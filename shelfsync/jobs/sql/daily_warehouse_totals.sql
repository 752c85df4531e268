SELECT f.stock_date, f.warehouse, d.xid AS warehouse_id,
       CAST(coalesce(sum(f.volume), 0) AS BIGINT) AS total_volume,
       count(*) FILTER (WHERE f.volume <> 0) AS article_count,
       count(*) FILTER (WHERE f.volume = 0) AS zero_count,
       count(*) FILTER (WHERE f.volume IS NULL) AS null_count
FROM warehouse_stock f LEFT JOIN dim_warehouse d ON d.id = f.warehouse
GROUP BY f.stock_date, f.warehouse, d.xid
