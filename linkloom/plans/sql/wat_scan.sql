SELECT file, line_no,
       CASE WHEN regexp_matches(line, '^\s*$') THEN 'blank'
            WHEN NOT json_valid(line) THEN 'not_json'
            WHEN json_type(line::JSON) <> 'OBJECT' THEN 'not_object'
            ELSE 'object' END AS status,
       CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT'
             AND json_type(line::JSON, '$.Envelope."WARC-Header-Metadata"."WARC-Target-URI"') = 'VARCHAR'
            THEN json_extract_string(line::JSON, '$.Envelope."WARC-Header-Metadata"."WARC-Target-URI"') END AS target_uri
FROM wat_lines
