SELECT dataset, source_file, line_no,
       CASE WHEN regexp_full_match(line_text, '[ \t\r\n]*') THEN 'blank' WHEN is_json THEN 'not_object'
            ELSE 'invalid_json' END AS reason,
       strlen(line_text) AS byte_count, sha256(line_text) AS digest
FROM feed_lines WHERE NOT is_record
