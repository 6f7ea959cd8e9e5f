-- Stores and brands with a sales row month to date (report day 2026-09-30).
WITH m AS (
  SELECT st.id_store, b.brand FROM fact_sales f
  JOIN dim_store st ON st.id = f.store_id JOIN dim_brand b ON b.id = f.brand_id
  WHERE f.sale_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'
)
SELECT DISTINCT 'store' AS kind, id_store, CAST(NULL AS VARCHAR) AS brand FROM m
UNION ALL
SELECT DISTINCT 'brand' AS kind, CAST(NULL AS BIGINT) AS id_store, brand FROM m
