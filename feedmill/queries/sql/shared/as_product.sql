-- Each record read as a product.
SELECT line_text, f['/sku'].text AS sku, f['/sku'].key IS NOT NULL AS has_sku, f['/name'].text AS name,
       f['/category'].text AS category, f['/price'].amount AS price, f['/popularity'].number AS popularity,
       ['Missing required field: ' || n FOR n IN ['sku', 'name', 'price', 'category', 'popularity']
           IF f['/' || n].text IS NULL]
       || CASE WHEN f['/price'].text IS NULL OR price > 0 THEN []
               WHEN price IS NULL THEN ['Invalid price format'] ELSE ['Price must be positive'] END
       || CASE WHEN f['/popularity'].text IS NULL OR popularity > 0 THEN []
               WHEN popularity IS NULL THEN ['Invalid popularity format'] ELSE ['Popularity must be greater than 0'] END
           AS errors
FROM json_records
