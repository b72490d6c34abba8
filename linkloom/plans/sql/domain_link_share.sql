WITH pairs AS (SELECT target_domain, source_domain, count(*) AS n FROM stored_links GROUP BY ALL),
ranked AS (SELECT *, sum(n) OVER (PARTITION BY target_domain) AS total,
                  row_number() OVER (PARTITION BY target_domain ORDER BY n DESC, source_domain) AS place FROM pairs)
SELECT target_domain, total::BIGINT AS inbound_links, source_domain AS top_source_domain, n AS top_source_links, n / total AS top_source_share
FROM ranked WHERE place = 1
