-- Every day between the first and last snapshot with its stock row count.
WITH days AS (
  SELECT CAST(d AS DATE) AS candidate_date
  FROM (SELECT MIN(stock_date) AS lo, MAX(stock_date) AS hi FROM fact_stock) r,
       generate_series(r.lo, r.hi, INTERVAL 1 DAY) g(d)
  WHERE r.lo IS NOT NULL
), c AS (SELECT stock_date, COUNT(*) AS n FROM fact_stock GROUP BY stock_date)
SELECT candidate_date, c.n IS NOT NULL AS "exists", CAST(COALESCE(c.n, 0) AS BIGINT) AS "rows"
FROM days LEFT JOIN c ON c.stock_date = days.candidate_date
