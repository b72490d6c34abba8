SELECT link_id, trim(path, '/') IN ('', 'index.html', 'index.php', 'index.htm') AS is_homepage
FROM (SELECT link_id, regexp_replace(regexp_extract(regexp_replace(target_url, '[\t\r\n]', '', 'g'), '^[^:/?#]+://[^/?#]*([^?#]*)', 1), ';[^/]*$', '') AS path FROM stored_links)
