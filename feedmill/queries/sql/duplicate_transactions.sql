SELECT transaction_id, count(*) AS copies, count(DISTINCT row(customer_id, sku, quantity, total_cost)) AS variants,
       if(variants = 1, 'resend', 'conflict') AS kind, arg_min(source_file, arrival) AS first_file,
       arg_min(line_no, arrival) AS first_line, max(feed_date) AS last_date
FROM sale_records WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
