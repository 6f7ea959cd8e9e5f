WITH stock AS (
    SELECT s.id_store, b.brand, f.stock_date, CAST(sum(f.stock_volume) AS BIGINT) AS closing
    FROM fact_stock f JOIN dim_store s ON s.id = f.store_id JOIN dim_brand b ON b.id = f.brand_id
    GROUP BY ALL
),
intervals AS (
    SELECT *, lag(stock_date) OVER pair AS prev_date, lag(closing) OVER pair AS opening
    FROM stock WINDOW pair AS (PARTITION BY id_store, brand ORDER BY stock_date)
),
sales AS (
    SELECT s.id_store, b.brand, f.sale_date, f.day_qty
    FROM fact_sales f JOIN dim_store s ON s.id = f.store_id JOIN dim_brand b ON b.id = f.brand_id
)
SELECT i.id_store, i.brand, i.stock_date, i.prev_date, i.opening,
       CAST(coalesce(sum(x.day_qty), 0) AS BIGINT) AS sold, i.closing,
       CAST(i.closing - i.opening + coalesce(sum(x.day_qty), 0) AS BIGINT) AS unexplained
FROM intervals i LEFT JOIN sales x
    ON x.id_store = i.id_store AND x.brand = i.brand AND x.sale_date > i.prev_date AND x.sale_date <= i.stock_date
WHERE i.prev_date IS NOT NULL
GROUP BY i.id_store, i.brand, i.stock_date, i.prev_date, i.opening, i.closing
