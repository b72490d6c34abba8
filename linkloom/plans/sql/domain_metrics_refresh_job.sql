WITH new AS (
  SELECT 'outbound_links_count' AS metric_name, count(*) AS metric_value, source_domain AS domain, crawl_date
  FROM stored_links GROUP BY source_domain, crawl_date
  UNION ALL
  SELECT 'inbound_links_count', count(*), target_domain, crawl_date FROM stored_links GROUP BY target_domain, crawl_date)
SELECT metric_name, metric_value, domain, crawl_date FROM new
UNION ALL
SELECT metric_name, metric_value, domain, crawl_date FROM domain_metrics m
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.domain = m.domain AND n.metric_name = m.metric_name AND n.crawl_date = m.crawl_date)
