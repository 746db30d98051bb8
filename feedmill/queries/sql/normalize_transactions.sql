SELECT source_file, line_no, normalized, transaction_id, customer_id, sku, quantity, total_cost FROM sale_records
