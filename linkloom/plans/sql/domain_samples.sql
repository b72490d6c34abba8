SELECT target_domain, arg_min(target_url, link_id) AS sample_url, count(*) AS link_count
FROM stored_links GROUP BY target_domain
