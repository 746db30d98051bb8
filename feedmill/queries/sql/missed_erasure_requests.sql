SELECT source_file, line_no, due_date,
       CASE WHEN id_key IN (SELECT id FROM known_identities)
            OR email_key IN (SELECT email FROM known_identities) THEN 'other_time'
            WHEN lower(trim(id_key, ' ')) IN (SELECT lower(trim(id, ' ')) FROM known_identities)
              OR lower(trim(email_key, ' ')) IN (SELECT lower(trim(email, ' '))
                  FROM known_identities) THEN 'case_or_space'
            ELSE 'unknown' END AS reason
FROM request_lines ANTI JOIN erasure_audit_log USING (source_file, line_no)
WHERE actionable
