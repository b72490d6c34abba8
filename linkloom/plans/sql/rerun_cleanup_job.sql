SELECT link_id,
       CASE WHEN created_at::DATE > min(created_at::DATE) OVER (PARTITION BY source_domain, target_domain, source_url, target_url, crawl_date)
            THEN 'removed' ELSE 'kept' END AS outcome,
       source_domain, target_domain, source_url, target_url, crawl_date, created_at
FROM stored_links
