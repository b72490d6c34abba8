SELECT target_domain, crawl_date, count(*) AS inbound_links_count FROM stored_links GROUP BY target_domain, crawl_date
