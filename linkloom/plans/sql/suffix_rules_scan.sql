WITH t AS (SELECT line_no, trim(line) AS t FROM suffix_list_lines),
marks AS (
  SELECT min(line_no) FILTER (WHERE t LIKE '//%===BEGIN ICANN DOMAINS===%') AS ib,
         max(line_no) FILTER (WHERE t LIKE '//%===END ICANN DOMAINS===%') AS ie,
         min(line_no) FILTER (WHERE t LIKE '//%===BEGIN PRIVATE DOMAINS===%') AS pb,
         max(line_no) FILTER (WHERE t LIKE '//%===END PRIVATE DOMAINS===%') AS pe
  FROM t)
SELECT line_no,
       CASE WHEN line_no > ib AND line_no < coalesce(ie, 9e18) THEN 'icann'
            WHEN line_no > pb AND line_no < coalesce(pe, 9e18) THEN 'private' END AS section,
       CASE WHEN t LIKE '!%' THEN 'exception' WHEN t LIKE '*.%' THEN 'wildcard' ELSE 'normal' END AS kind,
       lower(regexp_replace(t, '^!', '')) AS rule,
       CAST(len(string_split(lower(regexp_replace(t, '^!', '')), '.')) AS INTEGER) AS labels
FROM t, marks
WHERE t <> '' AND NOT t LIKE '//%'
