-- Extract files where some line landed more than once.
WITH per_line AS (
  SELECT 'sales' AS extract, source_file, source_row, COUNT(*) AS n FROM sales_extract GROUP BY ALL
  UNION ALL
  SELECT 'stock', source_file, source_row, COUNT(*) FROM stock_extract GROUP BY ALL
)
SELECT extract, source_file, COUNT(*) AS lines, CAST(SUM(n) AS BIGINT) AS landed_rows,
  COUNT(*) FILTER (WHERE n > 1) AS repeated_lines, MIN(n) = MAX(n) AND MIN(n) >= 2 AS whole_file
FROM per_line GROUP BY extract, source_file HAVING MAX(n) > 1
