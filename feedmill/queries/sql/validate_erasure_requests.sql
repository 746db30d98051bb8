SELECT source_file, line_no, customer_id, email, actionable, errors, if(successful, 'successful', 'failed') AS outcome,
       due_date
FROM request_lines
