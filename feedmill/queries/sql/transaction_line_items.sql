SELECT source_file, line_no, item_no, feed_date, transaction_id, customer_id, i.sku, i.quantity, i.total AS line_total
FROM sale_records JOIN basket_items i USING (line_text) WHERE normalized
UNION ALL
SELECT source_file, line_no, 1, feed_date, transaction_id, customer_id, sku, quantity, total_cost
FROM sale_records WHERE normalized AND NOT has_list
