SELECT id, email, regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?') IS TRUE AS is_valid
FROM stored_customers
