-- The master's events when only the requests are applied.
SELECT true AS is_request, due_date AS happens_on, arrival, arrival AS step, id_key, email_key,
       NULL::VARCHAR AS id, NULL::VARCHAR AS first_name, NULL::VARCHAR AS last_name, NULL::VARCHAR AS email
FROM request_lines
