SELECT source_file, line_no, id, due_date AS applied_on, matched_by, was_anonymized
FROM master_states JOIN request_lines USING (arrival)
WHERE matched_by IS NOT NULL
