-- The id and address of every stored customer and every customer record.
SELECT id, email, anonymized IS TRUE AS anonymized FROM stored_customers
UNION SELECT id, email, false FROM customer_records WHERE has_id
