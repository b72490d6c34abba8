SELECT list(url ORDER BY segment_pos) AS segments, CAST(count(*) AS INTEGER) AS total_segments,
       TIMESTAMP '2026-09-01 00:00:00' AS collected_at
FROM (
  SELECT row_number() OVER (ORDER BY line_no) - 1 AS segment_pos, 'https://data.commoncrawl.org/' || path AS url
  FROM (SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS path FROM crawl_manifest WHERE listing LIKE '%wat.paths.gz')
  WHERE path <> '')
WHERE segment_pos < 3
