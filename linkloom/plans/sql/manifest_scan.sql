SELECT listing, CAST(row_number() OVER (PARTITION BY listing ORDER BY line_no) - 1 AS BIGINT) AS segment_pos, path,
       'https://data.commoncrawl.org/' || path AS url,
       nullif(split_part(path, '/', 2), '') AS crawl_id,
       regexp_extract(path, '[^/]*$', 0) AS file_name
FROM (SELECT listing, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS path FROM crawl_manifest)
WHERE path <> ''
