SELECT source_file, line_no, sku, quantity, total_cost, price, expected_cost, difference,
       CASE WHEN difference IS NULL THEN 'bad_format' WHEN errors = [] THEN 'match' ELSE 'mismatch' END AS verdict
FROM checked_sales WHERE shape_errors = [] AND listed
