-- The dated erasure lines, malformed ones included.
SELECT * REPLACE (successful IS TRUE AS successful), feed_date + 1 AS due_date,
       coalesce(id_key, email_key) IS NOT NULL AS actionable
FROM dated_lines LEFT JOIN as_request USING (line_text)
WHERE dataset = 'erasure-requests'
