SELECT domain, CAST(sum(o) AS BIGINT) AS outbound, CAST(sum(i) AS BIGINT) AS inbound FROM (
  SELECT source_domain AS domain, 1 AS o, 0 AS i FROM stored_links
  UNION ALL SELECT target_domain AS domain, 0 AS o, 1 AS i FROM stored_links) GROUP BY domain
