-- The brand report's GRAND TOTAL row for 2026-09-30 / 2026-09-27: sums over the
-- listed brands with days of cover and growth recomputed from the sums.
WITH sales AS (
  SELECT brand_id,
    SUM(day_qty) FILTER (WHERE sale_date = DATE '2026-09-30') AS day_qty,
    SUM(day_revenue) FILTER (WHERE sale_date = DATE '2026-09-30') AS day_revenue,
    SUM(day_qty) FILTER (WHERE sale_date >= DATE '2026-09-01') AS mtd_qty,
    SUM(day_revenue) FILTER (WHERE sale_date >= DATE '2026-09-01') AS mtd_revenue,
    SUM(day_qty) FILTER (WHERE sale_date < DATE '2026-09-01') AS sp_qty,
    SUM(day_revenue) FILTER (WHERE sale_date < DATE '2026-09-01') AS sp_revenue,
    BOOL_OR(sale_date >= DATE '2026-09-01') AS in_sales
  FROM fact_sales
  WHERE sale_date BETWEEN DATE '2026-08-01' AND DATE '2026-08-30'
     OR sale_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'
  GROUP BY brand_id
), stock AS (
  SELECT brand_id, SUM(new_stock) AS new_stock, SUM(COALESCE(error_new_units, 0)) AS error_new_units,
         SUM(demo_units) AS demo_units, SUM(stock_volume) AS stock_volume
  FROM fact_stock WHERE stock_date = DATE '2026-09-27' GROUP BY brand_id
), listed AS (
  SELECT b.brand,
    CAST(COALESCE(s.day_qty, 0) AS BIGINT) AS day_qty,
    CAST(COALESCE(s.day_revenue, 0) AS DECIMAL(28,2)) AS day_revenue,
    CAST(COALESCE(s.mtd_qty, 0) AS BIGINT) AS mtd_qty,
    CAST(COALESCE(s.mtd_revenue, 0) AS DECIMAL(28,2)) AS mtd_revenue,
    CAST(COALESCE(s.sp_qty, 0) AS BIGINT) AS sp_qty,
    CAST(COALESCE(s.sp_revenue, 0) AS DECIMAL(28,2)) AS sp_revenue,
    CAST(COALESCE(k.new_stock, 0) AS BIGINT) AS new_stock,
    CAST(COALESCE(k.error_new_units, 0) AS BIGINT) AS error_new_units,
    CAST(COALESCE(k.demo_units, 0) AS BIGINT) AS demo_units,
    CAST(COALESCE(k.stock_volume, 0) AS BIGINT) AS stock_volume
  FROM sales s FULL OUTER JOIN stock k ON s.brand_id = k.brand_id
  JOIN dim_brand b ON b.id = COALESCE(s.brand_id, k.brand_id)
  WHERE COALESCE(s.in_sales, FALSE) OR k.brand_id IS NOT NULL
), detail AS (
  SELECT *, FALSE AS is_total,
    CAST(ROW_NUMBER() OVER (ORDER BY mtd_revenue DESC, brand COLLATE "C" ASC) AS INTEGER) AS position
  FROM listed
), total AS (
  SELECT 'GRAND TOTAL' AS brand,
    CAST(COALESCE(SUM(day_qty), 0) AS BIGINT) AS day_qty,
    CAST(COALESCE(SUM(day_revenue), 0) AS DECIMAL(28,2)) AS day_revenue,
    CAST(COALESCE(SUM(mtd_qty), 0) AS BIGINT) AS mtd_qty,
    CAST(COALESCE(SUM(mtd_revenue), 0) AS DECIMAL(28,2)) AS mtd_revenue,
    CAST(COALESCE(SUM(sp_qty), 0) AS BIGINT) AS sp_qty,
    CAST(COALESCE(SUM(sp_revenue), 0) AS DECIMAL(28,2)) AS sp_revenue,
    CAST(COALESCE(SUM(new_stock), 0) AS BIGINT) AS new_stock,
    CAST(COALESCE(SUM(error_new_units), 0) AS BIGINT) AS error_new_units,
    CAST(COALESCE(SUM(demo_units), 0) AS BIGINT) AS demo_units,
    CAST(COALESCE(SUM(stock_volume), 0) AS BIGINT) AS stock_volume,
    TRUE AS is_total, CAST(COUNT(*) + 1 AS INTEGER) AS position
  FROM listed
), allrows AS (
  SELECT * FROM detail UNION ALL BY NAME SELECT * FROM total
)
SELECT day_qty, day_revenue, mtd_qty, mtd_revenue, sp_qty, sp_revenue,
  new_stock, error_new_units, demo_units, stock_volume,
  CASE WHEN mtd_qty = 0 THEN 0.0 ELSE CAST(stock_volume AS DOUBLE) / (CAST(mtd_qty AS DOUBLE) / 30) END AS stock_days,
  CASE WHEN sp_revenue = 0 THEN 0.0 ELSE CAST(mtd_revenue - sp_revenue AS DOUBLE) / CAST(sp_revenue AS DOUBLE) END AS growth_rate
FROM allrows WHERE is_total
