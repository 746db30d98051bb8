-- The dated product records.
SELECT * FROM dated_lines JOIN as_product USING (line_text) WHERE dataset = 'products'
