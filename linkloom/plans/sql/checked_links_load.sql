SELECT link_id,
       CASE WHEN EXISTS (SELECT 1 FROM site_registry r WHERE r.domain = l.source_domain) THEN 'loaded' ELSE 'quarantined' END AS outcome,
       source_domain, target_domain, source_url, target_url, crawl_date
FROM stored_links l
