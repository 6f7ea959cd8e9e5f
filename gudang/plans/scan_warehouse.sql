-- Sales facts a 2026-09-30 report reads, tagged by day, month to date and same period.
SELECT id, sale_date, store_id, brand_id, day_qty, day_revenue,
  sale_date = DATE '2026-09-30' AS in_day,
  sale_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-30' AS in_mtd,
  sale_date BETWEEN DATE '2026-08-01' AND DATE '2026-08-30' AS in_sp
FROM fact_sales WHERE sale_date BETWEEN DATE '2026-08-01' AND DATE '2026-09-30'
