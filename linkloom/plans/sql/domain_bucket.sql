SELECT source_domain, CAST(CAST(('0x' || substr(md5(source_domain), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS domain_bucket
FROM (SELECT DISTINCT source_domain FROM stored_links)
