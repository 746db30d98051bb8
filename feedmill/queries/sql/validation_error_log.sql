SELECT dataset, source_file, line_no, generate_subscripts(errors, 1)::INT AS error_no,
       coalesce(record_id, 'unknown') AS record_id, unnest(errors) AS message
FROM checked_lines
