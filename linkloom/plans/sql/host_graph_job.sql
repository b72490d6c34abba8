WITH hosts AS (SELECT regexp_replace(regexp_replace(regexp_replace(regexp_extract(source_url, '^https?://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''), '\.$', '') AS s,
                      regexp_replace(regexp_replace(regexp_replace(regexp_extract(target_url, '^https?://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''), '\.$', '') AS t
               FROM stored_links),
named AS (SELECT CASE WHEN regexp_full_match(s, '[0-9.]+') THEN s ELSE array_to_string(list_reverse(string_split(lower(s), '.')), '.') END AS s,
                 CASE WHEN regexp_full_match(t, '[0-9.]+') THEN t ELSE array_to_string(list_reverse(string_split(lower(t), '.')), '.') END AS t
          FROM hosts WHERE s != '' AND t != ''),
nodes AS (SELECT host, row_number() OVER (ORDER BY host) - 1 AS id FROM (SELECT s AS host FROM named UNION SELECT t FROM named))
SELECT a.id, b.id, s, t, count(*) FROM named JOIN nodes a ON a.host = s JOIN nodes b ON b.host = t WHERE s != t GROUP BY ALL
