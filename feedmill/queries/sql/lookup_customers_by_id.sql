SELECT source_file, line_no, customer_id, id IS NOT NULL AS found, first_name, last_name, email
FROM sale_records LEFT JOIN stored_customers ON id = customer_id
WHERE customer_id IS NOT NULL
