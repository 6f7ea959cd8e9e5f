-- Published shop matrix for 2026-09-30: every cell and total of the long-form
-- matrix with revenue rounded half away from zero to whole rupiah.
WITH m AS (
  SELECT st.id_store, st.store_name, b.brand, f.sale_date, f.day_revenue
  FROM fact_sales f JOIN dim_store st ON st.id = f.store_id JOIN dim_brand b ON b.id = f.brand_id
  WHERE f.sale_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'
), sums AS (
  SELECT id_store, brand,
    COALESCE(SUM(day_revenue) FILTER (WHERE sale_date = DATE '2026-09-30'), 0) AS day_revenue,
    SUM(day_revenue) AS mtd_revenue
  FROM m GROUP BY id_store, brand
), stores AS (
  SELECT id_store, store_name,
    COALESCE(SUM(day_revenue) FILTER (WHERE sale_date = DATE '2026-09-30'), 0) AS day_revenue,
    SUM(day_revenue) AS mtd_revenue
  FROM m GROUP BY id_store, store_name
), spos AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY mtd_revenue DESC, store_name COLLATE "C", id_store) AS store_position FROM stores
), brands AS (
  SELECT brand,
    COALESCE(SUM(day_revenue) FILTER (WHERE sale_date = DATE '2026-09-30'), 0) AS day_revenue,
    SUM(day_revenue) AS mtd_revenue
  FROM m GROUP BY brand
), bpos AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY mtd_revenue DESC, brand COLLATE "C") AS brand_position FROM brands
), allrows AS (
  SELECT 'cell' AS row_kind, s.id_store, s.store_name, b.brand, s.store_position, b.brand_position,
    COALESCE(x.day_revenue, 0) AS day_revenue, COALESCE(x.mtd_revenue, 0) AS mtd_revenue
  FROM spos s CROSS JOIN bpos b LEFT JOIN sums x ON x.id_store = s.id_store AND x.brand = b.brand
  UNION ALL
  SELECT 'store_total', id_store, store_name, NULL, store_position, NULL, day_revenue, mtd_revenue FROM spos
  UNION ALL
  SELECT 'brand_total', NULL, NULL, brand, NULL, brand_position, day_revenue, mtd_revenue FROM bpos
  UNION ALL
  SELECT 'grand_total', NULL, NULL, NULL, NULL, NULL,
    COALESCE(SUM(day_revenue) FILTER (WHERE sale_date = DATE '2026-09-30'), 0), SUM(day_revenue)
  FROM m HAVING COUNT(*) > 0
)
SELECT row_kind, CAST(id_store AS BIGINT) AS id_store, brand,
  CAST(store_position AS INTEGER) AS store_position, CAST(brand_position AS INTEGER) AS brand_position,
  CAST(ROUND(day_revenue, 0) AS BIGINT) AS day_rev, CAST(ROUND(mtd_revenue, 0) AS BIGINT) AS mtd_rev
FROM allrows
