-- Shop matrix brand columns ordered by total month-to-date revenue, then brand.
WITH t AS (
  SELECT b.brand, CAST(SUM(f.day_revenue) AS DECIMAL(28,2)) AS total_mtd_revenue
  FROM fact_sales f JOIN dim_brand b ON b.id = f.brand_id
  WHERE f.sale_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'
  GROUP BY b.brand
)
SELECT brand, total_mtd_revenue,
  CAST(ROW_NUMBER() OVER (ORDER BY total_mtd_revenue DESC, brand COLLATE "C") AS INTEGER) AS column_position,
  brand || ' DAY Rev' AS day_label, brand || ' MTD Rev' AS mtd_label
FROM t
