SELECT source_file, line_no, feed_date, transaction_id, sku, 'Product SKU ' || sku || ' not found' AS warning,
       feed_date NOT IN (SELECT feed_date FROM daily_product_catalog) AS catalog_empty
FROM priced_sales WHERE shape_errors = [] AND NOT listed
