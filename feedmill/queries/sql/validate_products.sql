SELECT source_file, line_no, sku, errors FROM product_records
