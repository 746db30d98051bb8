-- Each record read as a customer.
SELECT line_text, f['/id'].text AS id, f['/id'].key IS NOT NULL AS has_id,
       f['/first_name'].text AS first_name, f['/last_name'].text AS last_name,
       f['/email'].text AS email, f['/email'].key AS email_key,
       ['Missing required field: ' || n FOR n IN ['id', 'first_name', 'last_name', 'email'] IF f['/' || n].key IS NULL]
       || if(NOT regexp_full_match(email_key, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?'),
           ['Invalid email format'], [])
           AS errors
FROM json_records
