-- Change in stock volume since the previous snapshot row of the same store and brand.
SELECT st.id_store, b.brand, f.stock_date, f.stock_volume,
  LAG(f.stock_date) OVER w AS prev_date, LAG(f.stock_volume) OVER w AS prev_volume,
  f.stock_volume - LAG(f.stock_volume) OVER w AS change
FROM fact_stock f JOIN dim_store st ON st.id = f.store_id JOIN dim_brand b ON b.id = f.brand_id
WINDOW w AS (PARTITION BY f.store_id, f.brand_id ORDER BY f.stock_date)
