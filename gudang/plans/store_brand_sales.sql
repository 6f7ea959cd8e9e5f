-- Day (2026-09-30) and month-to-date quantity and revenue per store and brand,
-- for pairs with a sales row month to date, named by the current dimensions.
SELECT st.id_store, st.store_name, b.brand,
  CAST(COALESCE(SUM(f.day_qty) FILTER (WHERE f.sale_date = DATE '2026-09-30'), 0) AS BIGINT) AS day_qty,
  CAST(COALESCE(SUM(f.day_revenue) FILTER (WHERE f.sale_date = DATE '2026-09-30'), 0) AS DECIMAL(28,2)) AS day_revenue,
  CAST(SUM(f.day_qty) AS BIGINT) AS mtd_qty,
  CAST(SUM(f.day_revenue) AS DECIMAL(28,2)) AS mtd_revenue
FROM fact_sales f
JOIN dim_store st ON st.id = f.store_id
JOIN dim_brand b ON b.id = f.brand_id
WHERE f.sale_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'
GROUP BY st.id_store, st.store_name, b.brand
