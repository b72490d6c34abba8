SELECT avg(s)::DOUBLE AS avg_subsections_strict, avg(l)::DOUBLE AS avg_subsections_lenient FROM (
  SELECT target_domain, count(DISTINCT nullif(sub, '')) AS s, count(DISTINCT sub) AS l
  FROM (SELECT target_domain, regexp_extract(regexp_replace(regexp_extract(regexp_replace(target_url, '[\t\r\n]', '', 'g'), '^[^:/?#]+://[^/?#]*([^?#]*)', 1), ';[^/]*$', ''), '^/*([^/]*)', 1) AS sub FROM stored_links)
  GROUP BY target_domain)
