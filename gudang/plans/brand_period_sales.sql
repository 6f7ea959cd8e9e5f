-- Quantity and revenue per brand for the report day 2026-09-30, month to date
-- and the same period of the previous month (2026-08-01 .. 2026-08-30).
WITH f AS (
  SELECT b.brand, s.sale_date, s.day_qty, s.day_revenue
  FROM fact_sales s JOIN dim_brand b ON b.id = s.brand_id
  WHERE s.sale_date BETWEEN DATE '2026-08-01' AND DATE '2026-08-30'
     OR s.sale_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'
)
SELECT brand,
  CAST(COALESCE(SUM(day_qty) FILTER (WHERE sale_date = DATE '2026-09-30'), 0) AS BIGINT) AS day_qty,
  CAST(COALESCE(SUM(day_revenue) FILTER (WHERE sale_date = DATE '2026-09-30'), 0) AS DECIMAL(28,2)) AS day_revenue,
  CAST(COALESCE(SUM(day_qty) FILTER (WHERE sale_date >= DATE '2026-09-01'), 0) AS BIGINT) AS mtd_qty,
  CAST(COALESCE(SUM(day_revenue) FILTER (WHERE sale_date >= DATE '2026-09-01'), 0) AS DECIMAL(28,2)) AS mtd_revenue,
  CAST(COALESCE(SUM(day_qty) FILTER (WHERE sale_date < DATE '2026-09-01'), 0) AS BIGINT) AS sp_qty,
  CAST(COALESCE(SUM(day_revenue) FILTER (WHERE sale_date < DATE '2026-09-01'), 0) AS DECIMAL(28,2)) AS sp_revenue
FROM f GROUP BY brand
