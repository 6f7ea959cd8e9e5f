-- Brands a report for 2026-09-30 / 2026-09-27 lists: sales month to date or stock on the snapshot.
WITH s AS (
  SELECT DISTINCT brand_id FROM fact_sales WHERE sale_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'
), k AS (
  SELECT DISTINCT brand_id FROM fact_stock WHERE stock_date = DATE '2026-09-27'
)
SELECT b.brand, s.brand_id IS NOT NULL AS in_sales, k.brand_id IS NOT NULL AS in_stock
FROM dim_brand b LEFT JOIN s ON s.brand_id = b.id LEFT JOIN k ON k.brand_id = b.id
WHERE s.brand_id IS NOT NULL OR k.brand_id IS NOT NULL
