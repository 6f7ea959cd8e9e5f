-- Every distinct sales extract line typed and cleaned, with category and key flags.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c), lines AS (SELECT DISTINCT ON (source_file, source_row) * FROM sales_extract),
clean AS (
  SELECT source_file, source_row, CASE WHEN regexp_full_match(trim(date_text, (SELECT c FROM ws)), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(date_text, (SELECT c FROM ws)), '%d/%m/%Y') AS DATE) END AS sale_date, TRY_CAST(trunc(TRY_CAST(trim(id_store, (SELECT c FROM ws)) AS DECIMAL(38,10))) AS INTEGER) AS id_store,
    COALESCE(NULLIF(trim(store_name, (SELECT c FROM ws)), ''), 'UNKNOWN STORE') AS store_name, CASE WHEN regexp_replace(trim(brand_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g') IS NULL OR regexp_replace(trim(brand_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g') = '' OR lower(regexp_replace(trim(brand_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g')) = 'nan' THEN 'UNKNOWN' ELSE CASE upper(regexp_replace(trim(brand_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g')) WHEN 'LENOVO' THEN 'Lenovo' WHEN 'ASUS' THEN 'Asus' WHEN 'ACER' THEN 'Acer' WHEN 'HP' THEN 'HP' WHEN 'DELL' THEN 'Dell' WHEN 'MSI' THEN 'MSI' WHEN 'APPLE' THEN 'Apple' WHEN 'AXIOO' THEN 'Axioo' WHEN 'ADVAN' THEN 'Advan' ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(trim(brand_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g'), '(\pL+|\PL+)'), lambda x: CASE WHEN regexp_matches(x, '^\pL') THEN upper(substring(x, 1, 1)) || lower(substring(x, 2)) ELSE x END), '') END END AS brand, COALESCE(TRY_CAST(round_even(TRY_CAST(trim(quantity, (SELECT c FROM ws)) AS DECIMAL(38,10)), 0) AS BIGINT), 0) AS qty,
    COALESCE(TRY_CAST(round_even(TRY_CAST(trim(revenue, (SELECT c FROM ws)) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS revenue, COALESCE(contains(lower(trim(main_category, (SELECT c FROM ws))), 'laptop'), false) AND COALESCE(contains(lower(trim(sub_category, (SELECT c FROM ws))), 'laptop'), false) AS laptop,
    trim(product_code, (SELECT c FROM ws)) AS product_code, date_text AS raw_date, id_store AS raw_store
  FROM lines
), flagged AS (SELECT *, laptop AND sale_date IS NOT NULL AND id_store IS NOT NULL AS kept FROM clean)
SELECT source_file, source_row, sale_date, id_store, store_name, brand, qty, revenue, laptop, kept FROM flagged
