SELECT link_id, source_domain FROM stored_links l
WHERE NOT EXISTS (SELECT 1 FROM site_registry r WHERE r.domain = l.source_domain)
