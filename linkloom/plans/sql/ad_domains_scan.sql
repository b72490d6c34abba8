SELECT DISTINCT unnest(CAST(json(string_agg(line, chr(10) ORDER BY line_no)) AS VARCHAR[])) AS domain FROM ad_list_file
