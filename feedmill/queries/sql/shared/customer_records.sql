-- The dated customer records.
SELECT * FROM dated_lines JOIN as_customer USING (line_text) WHERE dataset = 'customers'
