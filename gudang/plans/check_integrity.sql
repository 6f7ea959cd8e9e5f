-- Violations of the warehouse's uniqueness, not-null, foreign-key and length rules.
WITH rules AS (
  SELECT 'dim_brand' AS table_name, 'unique brand' AS rule,
    (SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM dim_brand WHERE brand IS NOT NULL GROUP BY brand)) AS violations
  UNION ALL SELECT 'dim_brand', 'brand not null', (SELECT COUNT(*) FROM dim_brand WHERE brand IS NULL)
  UNION ALL SELECT 'dim_brand', 'brand length', (SELECT COUNT(*) FROM dim_brand WHERE length(brand) > 100)
  UNION ALL SELECT 'dim_store', 'unique id_store',
    (SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM dim_store WHERE id_store IS NOT NULL GROUP BY id_store))
  UNION ALL SELECT 'dim_store', 'store_name not null', (SELECT COUNT(*) FROM dim_store WHERE store_name IS NULL)
  UNION ALL SELECT 'dim_store', 'store_name length', (SELECT COUNT(*) FROM dim_store WHERE length(store_name) > 255)
  UNION ALL SELECT 'fact_sales', 'unique key',
    (SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM fact_sales GROUP BY sale_date, store_id, brand_id))
  UNION ALL SELECT 'fact_sales', 'date not null', (SELECT COUNT(*) FROM fact_sales WHERE sale_date IS NULL)
  UNION ALL SELECT 'fact_sales', 'store fk',
    (SELECT COUNT(*) FROM fact_sales WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM dim_store WHERE id IS NOT NULL))
  UNION ALL SELECT 'fact_sales', 'brand fk',
    (SELECT COUNT(*) FROM fact_sales WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT id FROM dim_brand WHERE id IS NOT NULL))
  UNION ALL SELECT 'fact_stock', 'unique key',
    (SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM fact_stock GROUP BY stock_date, store_id, brand_id))
  UNION ALL SELECT 'fact_stock', 'date not null', (SELECT COUNT(*) FROM fact_stock WHERE stock_date IS NULL)
  UNION ALL SELECT 'fact_stock', 'store fk',
    (SELECT COUNT(*) FROM fact_stock WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM dim_store WHERE id IS NOT NULL))
  UNION ALL SELECT 'fact_stock', 'brand fk',
    (SELECT COUNT(*) FROM fact_stock WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT id FROM dim_brand WHERE id IS NOT NULL))
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM rules
