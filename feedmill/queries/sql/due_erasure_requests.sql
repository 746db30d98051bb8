SELECT due_date, kind, identifier, count(*) AS requests
FROM (SELECT due_date, unnest(['id', 'email']) AS kind, unnest([id_key, email_key]) AS identifier FROM request_lines)
WHERE identifier IS NOT NULL GROUP BY ALL
