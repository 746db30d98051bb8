SELECT id, 'anon_' || sha256(id)[:8] || '@example.com' AS pseudonym, count(*)
       OVER (PARTITION BY sha256(id)[:8]) AS shared_by
FROM (SELECT DISTINCT id FROM known_identities)
