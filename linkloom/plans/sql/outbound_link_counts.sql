SELECT source_domain, crawl_date, count(*) AS outbound_links_count FROM stored_links GROUP BY source_domain, crawl_date
