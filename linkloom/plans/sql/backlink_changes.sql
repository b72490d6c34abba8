WITH pairs AS (SELECT DISTINCT date_trunc('month', crawl_date)::DATE AS month, source_domain, target_domain FROM stored_links),
crawled AS (SELECT DISTINCT month, source_domain FROM pairs),
both_months AS (SELECT a.month, a.source_domain FROM crawled a JOIN crawled b
                ON a.source_domain = b.source_domain AND b.month = (a.month - INTERVAL 1 MONTH)::DATE),
gained AS (SELECT p.month, p.source_domain, p.target_domain, 'gained' AS change FROM pairs p SEMI JOIN both_months USING (month, source_domain)
           WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.source_domain = p.source_domain AND q.target_domain = p.target_domain
                             AND q.month = (p.month - INTERVAL 1 MONTH)::DATE)),
lost AS (SELECT c.month, p.source_domain, p.target_domain, 'lost' AS change FROM pairs p JOIN both_months c
         ON c.source_domain = p.source_domain AND p.month = (c.month - INTERVAL 1 MONTH)::DATE
         WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.source_domain = p.source_domain AND q.target_domain = p.target_domain AND q.month = c.month))
SELECT * FROM gained UNION ALL SELECT * FROM lost
