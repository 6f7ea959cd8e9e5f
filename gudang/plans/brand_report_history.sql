-- The brand scorecard for every day D of the sales history with snapshot K = D.
WITH span AS (SELECT MIN(sale_date) AS lo, MAX(sale_date) AS hi FROM fact_sales),
cal AS (
  SELECT CAST(g.d AS DATE) AS d FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) g(d)
),
win AS (
  SELECT c.d, f.brand_id,
    SUM(f.day_qty) FILTER (WHERE f.sale_date = c.d) AS day_qty,
    SUM(f.day_revenue) FILTER (WHERE f.sale_date = c.d) AS day_revenue,
    SUM(f.day_qty) FILTER (WHERE f.sale_date >= date_trunc('month', c.d)) AS mtd_qty,
    SUM(f.day_revenue) FILTER (WHERE f.sale_date >= date_trunc('month', c.d)) AS mtd_revenue,
    SUM(f.day_qty) FILTER (WHERE f.sale_date <= CAST(c.d - INTERVAL 1 MONTH AS DATE) AND f.sale_date < date_trunc('month', c.d)) AS sp_qty,
    SUM(f.day_revenue) FILTER (WHERE f.sale_date <= CAST(c.d - INTERVAL 1 MONTH AS DATE) AND f.sale_date < date_trunc('month', c.d)) AS sp_revenue,
    BOOL_OR(f.sale_date >= date_trunc('month', c.d)) AS in_sales
  FROM cal c JOIN fact_sales f
    ON f.sale_date BETWEEN CAST(date_trunc('month', c.d - INTERVAL 1 MONTH) AS DATE) AND c.d
  GROUP BY c.d, f.brand_id
), stock AS (
  SELECT stock_date AS d, brand_id, SUM(new_stock) AS new_stock, SUM(COALESCE(error_new_units, 0)) AS error_new_units,
    SUM(demo_units) AS demo_units, SUM(stock_volume) AS stock_volume
  FROM fact_stock, span WHERE stock_date BETWEEN span.lo AND span.hi GROUP BY 1, 2
), listed AS (
  SELECT COALESCE(w.d, k.d) AS report_date, b.brand,
    CAST(COALESCE(w.day_qty, 0) AS BIGINT) AS day_qty, CAST(COALESCE(w.day_revenue, 0) AS DECIMAL(28,2)) AS day_revenue,
    CAST(COALESCE(w.mtd_qty, 0) AS BIGINT) AS mtd_qty, CAST(COALESCE(w.mtd_revenue, 0) AS DECIMAL(28,2)) AS mtd_revenue,
    CAST(COALESCE(w.sp_qty, 0) AS BIGINT) AS sp_qty, CAST(COALESCE(w.sp_revenue, 0) AS DECIMAL(28,2)) AS sp_revenue,
    CAST(COALESCE(k.new_stock, 0) AS BIGINT) AS new_stock, CAST(COALESCE(k.error_new_units, 0) AS BIGINT) AS error_new_units,
    CAST(COALESCE(k.demo_units, 0) AS BIGINT) AS demo_units, CAST(COALESCE(k.stock_volume, 0) AS BIGINT) AS stock_volume
  FROM win w FULL OUTER JOIN stock k ON w.d = k.d AND w.brand_id = k.brand_id
  JOIN dim_brand b ON b.id = COALESCE(w.brand_id, k.brand_id)
  WHERE COALESCE(w.in_sales, FALSE) OR k.brand_id IS NOT NULL
), detail AS (
  SELECT *, FALSE AS is_total,
    CAST(ROW_NUMBER() OVER (PARTITION BY report_date ORDER BY mtd_revenue DESC, brand COLLATE "C") AS INTEGER) AS position
  FROM listed
), total AS (
  SELECT c.d AS report_date, 'GRAND TOTAL' AS brand,
    CAST(COALESCE(SUM(day_qty), 0) AS BIGINT) AS day_qty, CAST(COALESCE(SUM(day_revenue), 0) AS DECIMAL(28,2)) AS day_revenue,
    CAST(COALESCE(SUM(mtd_qty), 0) AS BIGINT) AS mtd_qty, CAST(COALESCE(SUM(mtd_revenue), 0) AS DECIMAL(28,2)) AS mtd_revenue,
    CAST(COALESCE(SUM(sp_qty), 0) AS BIGINT) AS sp_qty, CAST(COALESCE(SUM(sp_revenue), 0) AS DECIMAL(28,2)) AS sp_revenue,
    CAST(COALESCE(SUM(new_stock), 0) AS BIGINT) AS new_stock, CAST(COALESCE(SUM(error_new_units), 0) AS BIGINT) AS error_new_units,
    CAST(COALESCE(SUM(demo_units), 0) AS BIGINT) AS demo_units, CAST(COALESCE(SUM(stock_volume), 0) AS BIGINT) AS stock_volume,
    TRUE AS is_total, CAST(COUNT(l.brand) + 1 AS INTEGER) AS position
  FROM cal c LEFT JOIN listed l ON l.report_date = c.d GROUP BY c.d
), allrows AS (SELECT * FROM detail UNION ALL BY NAME SELECT * FROM total)
SELECT report_date, brand, is_total, position, day_qty, day_revenue, mtd_qty, mtd_revenue, sp_qty, sp_revenue,
  new_stock, error_new_units, demo_units, stock_volume,
  CASE WHEN mtd_qty = 0 THEN 0.0 ELSE CAST(stock_volume AS DOUBLE) / (CAST(mtd_qty AS DOUBLE) / dayofmonth(report_date)) END AS stock_days,
  CASE WHEN sp_revenue = 0 THEN 0.0 ELSE CAST(mtd_revenue - sp_revenue AS DOUBLE) / CAST(sp_revenue AS DOUBLE) END AS growth_rate
FROM allrows
