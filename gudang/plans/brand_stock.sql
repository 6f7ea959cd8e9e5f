-- New, error, demo and total stock units per brand on snapshot 2026-09-27.
SELECT b.brand,
  CAST(SUM(s.new_stock) AS BIGINT) AS new_stock,
  CAST(SUM(COALESCE(s.error_new_units, 0)) AS BIGINT) AS error_new_units,
  CAST(SUM(s.demo_units) AS BIGINT) AS demo_units,
  CAST(SUM(s.stock_volume) AS BIGINT) AS stock_volume
FROM fact_stock s JOIN dim_brand b ON b.id = s.brand_id
WHERE s.stock_date = DATE '2026-09-27'
GROUP BY b.brand
