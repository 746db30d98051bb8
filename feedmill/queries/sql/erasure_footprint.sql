WITH subjects AS (
    SELECT id_key AS id FROM request_lines WHERE id_key IS NOT NULL
    UNION SELECT id FROM known_identities WHERE email IN (SELECT email_key FROM request_lines)
),
traces AS (
    SELECT id, dataset, source_file, feed_date FROM customer_records WHERE has_id
    UNION ALL SELECT customer_id, dataset, source_file, feed_date FROM sale_records
)
SELECT id, id IN (SELECT id FROM stored_customers) AS in_store,
       count(*) FILTER (dataset = 'customers') AS customer_records,
       count(*) FILTER (dataset = 'transactions') AS transactions, count(DISTINCT source_file) AS files,
       max(feed_date) AS last_date
FROM subjects LEFT JOIN traces USING (id) GROUP BY id
