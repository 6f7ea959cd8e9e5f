-- Per-brand day and month-to-date revenue over all stores, plus the all-brand row.
WITH m AS (
  SELECT b.brand, f.sale_date, f.day_revenue FROM fact_sales f JOIN dim_brand b ON b.id = f.brand_id
  WHERE f.sale_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'
)
SELECT brand,
  CAST(COALESCE(SUM(day_revenue) FILTER (WHERE sale_date = DATE '2026-09-30'), 0) AS DECIMAL(28,2)) AS day_revenue,
  CAST(SUM(day_revenue) AS DECIMAL(28,2)) AS mtd_revenue
FROM m GROUP BY ROLLUP (brand)
HAVING COUNT(*) > 0
