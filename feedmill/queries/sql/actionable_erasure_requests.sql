SELECT source_file, line_no, id_key AS customer_id, email_key AS email FROM request_lines WHERE actionable
