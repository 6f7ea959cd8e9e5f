-- Load attempts, failures and rows touched per upload type and UTC month.
SELECT upload_type, CAST(date_trunc('month', CAST(timezone('UTC', uploaded_at) AS DATE)) AS DATE) AS month,
  COUNT(*) AS attempts, COUNT(*) FILTER (WHERE status = 'failed') AS failures,
  CAST(COALESCE(SUM(rows_inserted), 0) AS BIGINT) AS rows_inserted,
  CAST(COALESCE(SUM(rows_updated), 0) AS BIGINT) AS rows_updated,
  COUNT(DISTINCT file_name) AS files,
  MAX(uploaded_at) FILTER (WHERE status = 'success') AS last_success
FROM upload_log GROUP BY 1, 2
