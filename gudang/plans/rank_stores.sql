-- Shop matrix store rows ordered by month-to-date revenue, store name, store id.
WITH t AS (
  SELECT st.id_store, st.store_name, CAST(SUM(f.day_revenue) AS DECIMAL(28,2)) AS mtd_revenue
  FROM fact_sales f JOIN dim_store st ON st.id = f.store_id
  WHERE f.sale_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'
  GROUP BY st.id_store, st.store_name
)
SELECT id_store, store_name, mtd_revenue,
  CAST(ROW_NUMBER() OVER (ORDER BY mtd_revenue DESC, store_name COLLATE "C", id_store) AS INTEGER) AS position
FROM t
