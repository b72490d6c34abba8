SELECT DISTINCT listing, path, regexp_extract(path, '[^/]*$', 0) AS file_name
FROM (SELECT listing, regexp_replace(line, '^\s+|\s+$', '', 'g') AS path FROM crawl_manifest)
WHERE path <> '' AND regexp_extract(path, '[^/]*$', 0) NOT IN (
  SELECT regexp_extract(file, '[^/]*$', 0) FROM wat_lines
  UNION SELECT regexp_extract(file, '[^/]*$', 0) FROM warc_records)
