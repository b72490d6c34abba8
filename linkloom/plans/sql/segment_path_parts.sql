SELECT listing, line_no, path,
       nullif(split_part(path, '/', 2), '') AS crawl_id,
       nullif(split_part(path, '/', 4), '') AS segment_id,
       regexp_extract(path, '[^/]*$', 0) AS file_name,
       'links_' || replace(regexp_extract(path, '[^/]*$', 0), '.warc.gz', '') AS output_name
FROM (SELECT listing, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS path FROM crawl_manifest)
WHERE path <> ''
