SELECT id, first_name, last_name, email, false AS anonymized,
       if(id IN (SELECT id FROM stored_customers), 'replaced', 'inserted') AS outcome
FROM customer_records WHERE has_id QUALIFY arrival = max(arrival) OVER (PARTITION BY id)
UNION ALL
SELECT id, first_name, last_name, email, anonymized IS TRUE, 'kept'
FROM stored_customers WHERE id NOT IN (SELECT id FROM customer_records WHERE has_id)
