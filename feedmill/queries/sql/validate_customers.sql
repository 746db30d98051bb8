SELECT source_file, line_no, id, errors FROM customer_records
