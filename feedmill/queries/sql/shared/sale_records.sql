-- The dated sales.
SELECT * FROM dated_lines JOIN as_sale USING (line_text) WHERE dataset = 'transactions'
