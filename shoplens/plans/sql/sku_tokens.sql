, names AS (SELECT json_extract_string(record, '$.sku_name') AS sku_name FROM parsed_elements
            WHERE table_name = 'order_detail' AND op = 'INSERT' AND length(json_extract_string(record, '$.sku_name')) > 0),
per AS (SELECT sku_name, count(*) AS lines FROM names GROUP BY sku_name),
toks AS (SELECT sku_name, lines, unnest(regexp_extract_all(regexp_replace(lower(sku_name), '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+')) AS token FROM per)
SELECT sku_name, token, CAST(count(*) AS INTEGER) AS tf, any_value(lines) AS lines FROM toks GROUP BY sku_name, token
