-- Every distinct stock product name with the brand the stock loader reads from it.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c), lines AS (SELECT DISTINCT ON (source_file, source_row) product_name FROM stock_extract)
SELECT product_name, CASE WHEN regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g') IS NULL OR regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g') = '' OR lower(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g')) = 'nan' THEN 'UNKNOWN' WHEN starts_with(lower(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g')), 'macbook') THEN 'Apple' WHEN regexp_matches(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g'), '(?i)^laptop [^/ ]') THEN CASE WHEN regexp_replace(regexp_extract(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g'), '(?i)^laptop ([^\s/]+)', 1), '^[.,;:()\[\]{}]+|[.,;:()\[\]{}]+$', '', 'g') IS NULL OR regexp_replace(regexp_extract(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g'), '(?i)^laptop ([^\s/]+)', 1), '^[.,;:()\[\]{}]+|[.,;:()\[\]{}]+$', '', 'g') = '' OR lower(regexp_replace(regexp_extract(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g'), '(?i)^laptop ([^\s/]+)', 1), '^[.,;:()\[\]{}]+|[.,;:()\[\]{}]+$', '', 'g')) = 'nan' THEN 'UNKNOWN' ELSE CASE upper(regexp_replace(regexp_extract(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g'), '(?i)^laptop ([^\s/]+)', 1), '^[.,;:()\[\]{}]+|[.,;:()\[\]{}]+$', '', 'g')) WHEN 'LENOVO' THEN 'Lenovo' WHEN 'ASUS' THEN 'Asus' WHEN 'ACER' THEN 'Acer' WHEN 'HP' THEN 'HP' WHEN 'DELL' THEN 'Dell' WHEN 'MSI' THEN 'MSI' WHEN 'APPLE' THEN 'Apple' WHEN 'AXIOO' THEN 'Axioo' WHEN 'ADVAN' THEN 'Advan' ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(regexp_extract(regexp_replace(trim(product_name, (SELECT c FROM ws)), '[' || (SELECT c FROM ws) || ']+', ' ', 'g'), '(?i)^laptop ([^\s/]+)', 1), '^[.,;:()\[\]{}]+|[.,;:()\[\]{}]+$', '', 'g'), '(\pL+|\PL+)'), lambda x: CASE WHEN regexp_matches(x, '^\pL') THEN upper(substring(x, 1, 1)) || lower(substring(x, 2)) ELSE x END), '') END END ELSE 'UNKNOWN' END AS brand, COUNT(*) AS lines FROM lines GROUP BY product_name
