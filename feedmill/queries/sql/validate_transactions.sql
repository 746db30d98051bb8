SELECT source_file, line_no, s.transaction_id, errors, [w FOR w IN [c.warning, p.warning] IF w IS NOT NULL] AS warnings
FROM checked_sales s
LEFT JOIN unknown_customer_warnings c USING (source_file, line_no)
LEFT JOIN unknown_sku_warnings p USING (source_file, line_no)
