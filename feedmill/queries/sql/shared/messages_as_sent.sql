-- Every message that is a record, its top level read as a sale and priced by the stored products.
SELECT m.*, f['/quantity'].amount AS quantity, f['/total_cost'].amount AS total_cost, p.price,
       p.sku IS NOT NULL AS listed,
       ['Missing required field: ' || n FOR n IN ['transaction_id', 'customer_id', 'sku', 'quantity', 'total_cost']
        IF f['/' || n].text IS NULL] AS shape_errors
FROM raw_messages m JOIN json_records USING (line_text) LEFT JOIN stored_products p ON p.sku = f['/sku'].text
