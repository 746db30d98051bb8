-- Each record read as an erasure request.
SELECT line_text, f['/customer-id'].text AS customer_id, f['/email'].text AS email,
       f['/customer-id'].key AS id_key, f['/email'].key AS email_key,
       CASE WHEN id_key IS NULL AND email_key IS NULL
            THEN ['Erasure request must include at least one of customer-id or email']
            WHEN NOT regexp_full_match(email_key,
                '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?') THEN ['Invalid email format']
            ELSE [] END AS errors,
       (customer_id = '' AND email = 'invalid-email') IS NOT TRUE AS successful
FROM json_records
