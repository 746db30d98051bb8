-- The dated customer, product and sale lines. A malformed one has null errors.
SELECT dataset, source_file, line_no, feed_date, feed_hour, record_id, errors
FROM dated_lines
LEFT JOIN (SELECT arrival, id AS record_id, errors FROM customer_records
           UNION ALL SELECT arrival, sku, errors FROM product_records
           UNION ALL SELECT arrival, transaction_id, errors FROM checked_sales) USING (arrival)
WHERE dataset <> 'erasure-requests'
