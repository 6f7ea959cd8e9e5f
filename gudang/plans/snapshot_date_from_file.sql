-- Snapshot date of every stock file: explicit, else from its name, else 2026-09-30.
WITH files AS (
  SELECT file_name FROM upload_requests WHERE upload_type = 'stock'
  UNION SELECT source_file FROM stock_extract
), explicit AS (
  SELECT file_name, arg_min_null(stock_date, {'t': requested_at, 'r': request_id}) AS explicit
  FROM upload_requests WHERE upload_type = 'stock' GROUP BY file_name
), named AS (
  SELECT f.file_name, e.explicit,
    list_max(list_transform(regexp_extract_all(regexp_extract(f.file_name, '[^/\\]*$'), '20[0-9]{6}'),
      lambda m: CAST(try_strptime(m, '%Y%m%d') AS DATE))) AS name_date
  FROM files f LEFT JOIN explicit e USING (file_name)
), snap AS (
  SELECT file_name, name_date, COALESCE(explicit, name_date, DATE '2026-09-30') AS snapshot_date,
    CASE WHEN explicit IS NOT NULL THEN 'explicit' WHEN name_date IS NOT NULL THEN 'file_name' ELSE 'fallback' END AS source
  FROM named
)
SELECT file_name, name_date, snapshot_date, source FROM snap
