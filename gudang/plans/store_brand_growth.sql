-- Month-to-date revenue against the same period last month per store and brand (2026-09-30).
WITH s AS (
  SELECT store_id, brand_id,
    COALESCE(SUM(day_revenue) FILTER (WHERE sale_date >= DATE '2026-09-01'), 0) AS mtd_revenue,
    COALESCE(SUM(day_revenue) FILTER (WHERE sale_date < DATE '2026-09-01'), 0) AS sp_revenue
  FROM fact_sales
  WHERE sale_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'
     OR sale_date BETWEEN DATE '2026-08-01' AND DATE '2026-08-30'
  GROUP BY store_id, brand_id
)
SELECT st.id_store, st.store_name, b.brand,
  CAST(s.mtd_revenue AS DECIMAL(28,2)) AS mtd_revenue, CAST(s.sp_revenue AS DECIMAL(28,2)) AS sp_revenue,
  CASE WHEN s.sp_revenue = 0 THEN 0.0
       ELSE CAST(s.mtd_revenue - s.sp_revenue AS DOUBLE) / CAST(s.sp_revenue AS DOUBLE) END AS growth_rate
FROM s JOIN dim_store st ON st.id = s.store_id JOIN dim_brand b ON b.id = s.brand_id
