-- Every distinct stock extract line typed and cleaned, with buckets and keep flag.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c), lines AS (SELECT DISTINCT ON (source_file, source_row) * FROM stock_extract),
clean AS (
  SELECT source_file, source_row, TRY_CAST(trunc(TRY_CAST(trim(id_store, (SELECT c FROM ws)) AS DECIMAL(38,10))) AS INTEGER) AS id_store, COALESCE(NULLIF(trim(store_name, (SELECT c FROM ws)), ''), 'UNKNOWN STORE') AS store_name,
    regexp_replace(regexp_replace(trim(trim(main_category, (SELECT c FROM ws)), (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g'), '^[0-9]+ - ', '') AS main_category, regexp_replace(regexp_replace(trim(trim(sub_category, (SELECT c FROM ws)), (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g'), '^[0-9]+ - ', '') AS sub_category,
    CASE WHEN regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g') IS NULL OR regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g') = '' OR lower(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g')) = 'nan' THEN 'UNKNOWN' WHEN starts_with(lower(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g')), 'macbook') THEN 'Apple' WHEN regexp_matches(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g'), '(?i)^laptop [^/ ]') THEN CASE WHEN regexp_replace(regexp_extract(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g'), '(?i)^laptop ([^\s/]+)', 1), '^[.,;:()\[\]{}]+|[.,;:()\[\]{}]+$', '', 'g') IS NULL OR regexp_replace(regexp_extract(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g'), '(?i)^laptop ([^\s/]+)', 1), '^[.,;:()\[\]{}]+|[.,;:()\[\]{}]+$', '', 'g') = '' OR lower(regexp_replace(regexp_extract(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g'), '(?i)^laptop ([^\s/]+)', 1), '^[.,;:()\[\]{}]+|[.,;:()\[\]{}]+$', '', 'g')) = 'nan' THEN 'UNKNOWN' ELSE CASE upper(regexp_replace(regexp_extract(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g'), '(?i)^laptop ([^\s/]+)', 1), '^[.,;:()\[\]{}]+|[.,;:()\[\]{}]+$', '', 'g')) WHEN 'LENOVO' THEN 'Lenovo' WHEN 'ASUS' THEN 'Asus' WHEN 'ACER' THEN 'Acer' WHEN 'HP' THEN 'HP' WHEN 'DELL' THEN 'Dell' WHEN 'MSI' THEN 'MSI' WHEN 'APPLE' THEN 'Apple' WHEN 'AXIOO' THEN 'Axioo' WHEN 'ADVAN' THEN 'Advan' ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(regexp_extract(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g'), '(?i)^laptop ([^\s/]+)', 1), '^[.,;:()\[\]{}]+|[.,;:()\[\]{}]+$', '', 'g'), '(\pL+|\PL+)'), lambda x: CASE WHEN regexp_matches(x, '^\pL') THEN upper(substring(x, 1, 1)) || lower(substring(x, 2)) ELSE x END), '') END END ELSE 'UNKNOWN' END AS brand, COALESCE(TRY_CAST(round_even(TRY_CAST(trim(quantity, (SELECT c FROM ws)) AS DECIMAL(38,10)), 0) AS BIGINT), 0) AS qty, trim(inventory_status, (SELECT c FROM ws)) AS status
  FROM lines
), flagged AS (
  SELECT source_file, source_row, id_store, store_name, main_category, sub_category, brand, qty,
    CASE WHEN status = '1-New' THEN qty ELSE 0 END AS new_units,
    CASE WHEN status = '5-Error (New)' THEN qty ELSE 0 END AS error_units,
    CASE WHEN status IN ('3-Show', '7-Show (Sample)') THEN qty ELSE 0 END AS demo_units,
    COALESCE(contains(lower(main_category), 'laptop'), false) AND COALESCE(contains(lower(sub_category), 'laptop'), false) AS laptop,
    COALESCE(contains(lower(main_category), 'laptop'), false) AND COALESCE(contains(lower(sub_category), 'laptop'), false) AND id_store IS NOT NULL AS kept
  FROM clean
)
SELECT source_file, source_row, id_store, store_name, main_category, sub_category, brand, qty,
  new_units, error_units, demo_units, laptop, kept FROM flagged
