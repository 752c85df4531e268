-- Each warehouse, article and fact date with its summed volume, the previous
-- recorded date of the same warehouse and article, its volume and the change.
WITH days AS (
    SELECT warehouse, article, stock_date,
           sum(CAST(volume AS BIGINT)) AS volume, count(*) AS fact_rows
    FROM warehouse_stock
    GROUP BY warehouse, article, stock_date
)
SELECT warehouse, article, stock_date, volume, fact_rows,
       lag(stock_date) OVER w AS previous_date,
       lag(volume) OVER w AS previous_volume,
       volume - lag(volume) OVER w AS change
FROM days
WINDOW w AS (PARTITION BY warehouse, article ORDER BY stock_date ASC NULLS FIRST)
