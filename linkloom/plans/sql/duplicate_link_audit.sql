SELECT source_domain, target_domain, source_url, target_url, crawl_date, count(*) AS copies,
       min(link_id) AS first_link_id, max(link_id) AS last_link_id,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM stored_links GROUP BY ALL HAVING count(*) > 1
