SELECT strftime(crawl_date, '%Y_%m') AS month, source_domain, target_domain, source_url, target_url, crawl_date FROM stored_links
