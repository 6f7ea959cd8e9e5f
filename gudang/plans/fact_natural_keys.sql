-- Sales facts with the current store id and name and the brand name.
SELECT f.id, f.sale_date, s.id_store, s.store_name, b.brand, f.day_qty, f.day_revenue
FROM fact_sales f JOIN dim_store s ON s.id = f.store_id JOIN dim_brand b ON b.id = f.brand_id
