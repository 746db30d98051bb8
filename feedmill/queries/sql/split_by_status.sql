SELECT dataset, source_file, line_no, CASE WHEN errors IS NULL THEN 'malformed' WHEN errors = [] THEN 'valid'
       ELSE 'invalid' END AS status
FROM checked_lines
