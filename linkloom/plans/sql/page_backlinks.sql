WITH parts AS (SELECT *, regexp_matches(target_url, '^https?://') AS absolute,
                      regexp_extract(target_url, '^https?://([^/?#]*)', 1) AS host,
                      regexp_extract(target_url, '^https?://[^/?#]*([^#]*)', 1) AS rest FROM stored_links),
hosts AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(host, '^.*@', ''), ':(80|443)?$', ''), '\.$', '') AS name FROM parts)
SELECT CASE WHEN absolute THEN lower(name) || CASE WHEN starts_with(rest, '/') THEN '' ELSE '/' END || rest ELSE target_url END AS page,
       count(*), count(DISTINCT source_url), count(DISTINCT source_domain), min(crawl_date), max(crawl_date)
FROM hosts GROUP BY 1
