-- Each customer's entry after every event that could concern it, worked out one event at a time.
WITH RECURSIVE ids AS (
    SELECT id, 'anon_' || sha256(id)[:8] || '@example.com' AS pseudonym
    FROM (SELECT id FROM stored_customers UNION SELECT id FROM master_events WHERE NOT is_request)
),
addresses AS (
    SELECT id, email FROM stored_customers
    UNION SELECT id, email FROM master_events WHERE NOT is_request
    UNION SELECT id, pseudonym FROM ids
),
turns AS (
    SELECT customer, row_number() OVER (PARTITION BY customer ORDER BY step) AS turn, e.*
    FROM (SELECT coalesce(id, id_key) AS customer, step FROM master_events
          UNION SELECT a.id, step FROM addresses a JOIN master_events ON a.email = email_key)
    JOIN master_events e USING (step)
),
states AS (
    SELECT id, pseudonym, 0::BIGINT AS turn, s.id IS NOT NULL AS present, first_name, last_name, email,
           anonymized IS TRUE AS anonymized, NULL::DATE AS loaded_date, NULL::BOOLEAN AS is_request,
           NULL::DATE AS happens_on, NULL::BIGINT AS arrival, NULL::VARCHAR AS matched_by,
           NULL::BOOLEAN AS was_anonymized
    FROM ids LEFT JOIN stored_customers s USING (id)
    UNION ALL
    SELECT s.id, s.pseudonym, e.turn, s.present OR NOT e.is_request,
           CASE WHEN NOT e.is_request THEN e.first_name WHEN by_id OR by_email THEN 'ANONYMIZED' ELSE s.first_name END,
           CASE WHEN NOT e.is_request THEN e.last_name WHEN by_id OR by_email THEN 'ANONYMIZED' ELSE s.last_name END,
           CASE WHEN NOT e.is_request THEN e.email WHEN by_id OR by_email THEN s.pseudonym ELSE s.email END,
           e.is_request AND (s.anonymized OR by_id OR by_email),
           if(e.is_request, s.loaded_date, e.happens_on), e.is_request, e.happens_on, e.arrival,
           CASE WHEN by_id AND by_email THEN 'both' WHEN by_id THEN 'id' WHEN by_email THEN 'email' END, s.anonymized
    FROM (SELECT s, e, s.present AND (s.id = e.id_key) IS TRUE AS by_id, (s.email = e.email_key) IS TRUE AS by_email
          FROM states s JOIN turns e ON e.customer = s.id AND e.turn = s.turn + 1)
)
SELECT * FROM states WHERE present
