SELECT CAST(row_number() OVER (ORDER BY link_count DESC, target_domain) AS INTEGER) AS rank, target_domain, link_count
FROM (SELECT target_domain, count(*) AS link_count FROM stored_links GROUP BY target_domain)
ORDER BY link_count DESC, target_domain LIMIT 10
