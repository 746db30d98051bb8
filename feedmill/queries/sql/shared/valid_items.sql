-- The items of valid sales that name their SKU.
SELECT * FROM transaction_line_items SEMI JOIN (SELECT * FROM checked_sales WHERE errors = []) USING (source_file,
       line_no)
WHERE sku <> 'unknown'
