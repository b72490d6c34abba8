SELECT CAST(segment_pos AS INTEGER) AS segment_pos, path, url FROM (
  SELECT row_number() OVER (ORDER BY line_no) - 1 AS segment_pos, path, 'https://data.commoncrawl.org/' || path AS url
  FROM (SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS path FROM crawl_manifest WHERE listing LIKE '%wat.paths.gz')
  WHERE path <> '')
WHERE segment_pos < 3
