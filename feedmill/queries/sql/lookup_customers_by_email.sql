SELECT s.email, id, first_name, last_name, count(*) AS requests
FROM stored_customers s JOIN request_lines ON s.email = email_key
GROUP BY ALL
