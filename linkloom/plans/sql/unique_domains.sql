SELECT CAST(count(DISTINCT target_domain) AS BIGINT) AS total_unique_domains FROM stored_links
