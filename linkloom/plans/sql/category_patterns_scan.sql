WITH doc AS (SELECT json(string_agg(line, chr(10) ORDER BY line_no)) AS j FROM category_rules_file),
keys AS (SELECT j, unnest(json_keys(j)) AS pattern, generate_subscripts(json_keys(j), 1) AS priority FROM doc)
SELECT CAST(priority AS INTEGER) AS priority, pattern, json_extract_string(j, '$."' || pattern || '"') AS category FROM keys
