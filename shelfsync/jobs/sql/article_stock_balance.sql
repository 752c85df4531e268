-- Every article on every day, then runs of equal totals.
WITH days AS (
    SELECT CAST(unnest(generate_series(min(stock_date), max(stock_date), INTERVAL 1 DAY)) AS DATE) AS day FROM warehouse_stock
), present AS (
    SELECT day, warehouse, max(stock_date) AS stock_date FROM days JOIN warehouse_stock ON stock_date <= day GROUP BY day, warehouse
), stocked AS (
    SELECT day, article, sum(volume) AS total FROM present JOIN warehouse_stock USING (warehouse, stock_date) GROUP BY day, article
), first AS (
    SELECT article, min(stock_date) AS day FROM warehouse_stock GROUP BY article
), totals AS (
    SELECT f.article, d.day, CAST(coalesce(s.total, 0) AS BIGINT) AS total
    FROM first f JOIN days d ON d.day >= f.day LEFT JOIN stocked s ON s.day = d.day AND s.article = f.article
), starts AS (
    SELECT * FROM totals QUALIFY total IS DISTINCT FROM lag(total) OVER (PARTITION BY article ORDER BY day)
)
SELECT article, day AS from_date, CAST(lead(day) OVER (PARTITION BY article ORDER BY day) - INTERVAL 1 DAY AS DATE) AS to_date, total AS total_volume
FROM starts
