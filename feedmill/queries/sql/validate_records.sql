-- let priced_sales = messages_as_sent
SELECT *, errors = [] AS is_valid
FROM (
    SELECT topic, msg_partition, msg_offset,
           CASE topic WHEN 'customers' THEN 'customer' WHEN 'products' THEN 'product'
                WHEN 'transactions' THEN 'transaction'
                WHEN 'erasure-requests' THEN 'erasure' ELSE topic END AS record_type,
           CASE topic WHEN 'customers' THEN c.errors WHEN 'products' THEN p.errors WHEN 'transactions' THEN s.errors
                WHEN 'erasure-requests' THEN r.errors ELSE ['Unknown record type: ' || topic] END AS errors
    FROM checked_sales s
    JOIN as_customer c USING (line_text) JOIN as_product p USING (line_text) JOIN as_request r USING (line_text)
)
