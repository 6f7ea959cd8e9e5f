-- Monthly sales per brand with growth against the previous calendar month.
WITH m AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, brand_id,
         SUM(day_qty) AS qty, SUM(day_revenue) AS revenue
  FROM fact_sales GROUP BY 1, 2
)
SELECT m.month, b.brand, CAST(m.qty AS BIGINT) AS qty, CAST(m.revenue AS DECIMAL(28,2)) AS revenue,
  CAST(COALESCE(p.revenue, 0) AS DECIMAL(28,2)) AS prev_revenue,
  CASE WHEN COALESCE(p.revenue, 0) = 0 THEN 0.0
       ELSE CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth_rate
FROM m JOIN dim_brand b ON b.id = m.brand_id
LEFT JOIN m p ON p.brand_id = m.brand_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
