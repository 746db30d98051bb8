-- Every line of the four feeds.
SELECT 'customers' AS dataset, * FROM customer_feed
UNION ALL SELECT 'products', * FROM product_feed
UNION ALL SELECT 'transactions', * FROM transaction_feed
UNION ALL SELECT 'erasure-requests', * FROM erasure_feed
