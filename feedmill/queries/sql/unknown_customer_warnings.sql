SELECT source_file, line_no, feed_date, transaction_id, customer_id,
       'Customer ID ' || customer_id || ' not found' AS warning, arrives_on
FROM sale_records
LEFT JOIN (SELECT id AS customer_id, min(feed_date) AS arrives_on FROM customer_records WHERE has_id
    GROUP BY id) USING (customer_id)
WHERE shape_errors = [] AND customer_id NOT IN (SELECT id FROM stored_customers)
    AND (arrives_on <= feed_date) IS NOT TRUE
