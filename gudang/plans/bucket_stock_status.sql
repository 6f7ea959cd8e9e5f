-- How each raw stock status routes units, with lines and units.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c), lines AS (SELECT DISTINCT ON (source_file, source_row) * FROM stock_extract)
SELECT inventory_status AS raw_status,
  CASE WHEN trim(inventory_status, (SELECT c FROM ws)) = '1-New' THEN 'new' WHEN trim(inventory_status, (SELECT c FROM ws)) = '5-Error (New)' THEN 'error'
       WHEN trim(inventory_status, (SELECT c FROM ws)) IN ('3-Show', '7-Show (Sample)') THEN 'demo' ELSE 'none' END AS bucket,
  COUNT(*) AS lines, CAST(SUM(COALESCE(TRY_CAST(round_even(TRY_CAST(trim(quantity, (SELECT c FROM ws)) AS DECIMAL(38,10)), 0) AS BIGINT), 0)) AS BIGINT) AS units
FROM lines GROUP BY inventory_status
