-- Day and month-to-date revenue per store over all brands (report day 2026-09-30).
SELECT st.id_store, st.store_name,
  CAST(COALESCE(SUM(f.day_revenue) FILTER (WHERE f.sale_date = DATE '2026-09-30'), 0) AS DECIMAL(28,2)) AS day_revenue,
  CAST(SUM(f.day_revenue) AS DECIMAL(28,2)) AS mtd_revenue
FROM fact_sales f JOIN dim_store st ON st.id = f.store_id
WHERE f.sale_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'
GROUP BY st.id_store, st.store_name
