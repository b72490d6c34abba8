SELECT CAST(count(*) FILTER (WHERE path IN ('', '/', '/index.html', '/index.htm')) AS BIGINT) AS homepage_links,
       CAST(count(*) AS BIGINT) AS links,
       count(*) FILTER (WHERE path IN ('', '/', '/index.html', '/index.htm')) / nullif(count(*), 0)::DOUBLE AS homepage_ratio,
       100.0 * count(*) FILTER (WHERE path IN ('', '/', '/index.html', '/index.htm')) / nullif(count(*), 0)::DOUBLE AS homepage_pct
FROM (SELECT regexp_replace(regexp_extract(regexp_replace(target_url, '[\t\r\n]', '', 'g'), '^[^:/?#]+://[^/?#]*([^?#]*)', 1), ';[^/]*$', '') AS path FROM stored_links)
