WITH sales AS (
    SELECT true AS in_file, arrival, transaction_id,
           to_json((customer_id, sku, quantity::VARCHAR, total_cost::VARCHAR)) AS content
    FROM sale_records
    UNION ALL
    SELECT false, arrival, transaction_id, to_json((customer_id, sku, quantity::VARCHAR, total_cost::VARCHAR))
    FROM sourced_messages JOIN as_sale USING (line_text) WHERE topic = 'transactions'
)
SELECT transaction_id, count(*) FILTER (in_file) AS file_copies, count(*) FILTER (NOT in_file) AS stream_copies,
       CASE WHEN stream_copies = 0 THEN 'file_only' WHEN file_copies = 0 THEN 'stream_only'
            WHEN arg_min(content, arrival) FILTER (in_file) = arg_min(content, arrival) FILTER (NOT in_file) THEN 'same'
            ELSE 'different' END AS finding
FROM sales WHERE transaction_id IS NOT NULL GROUP BY transaction_id
