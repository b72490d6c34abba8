SELECT source_url, target_url, source_domain, target_domain,
       CAST(CAST(('0x' || substr(md5(source_domain), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS domain_bucket
FROM stored_links
