SELECT s.id, s.happens_on AS restored_on,
       (SELECT max(applied_on) FROM erasure_audit_log a WHERE a.id = s.id AND applied_on < s.happens_on) AS masked_on,
       (SELECT count(*) FROM customer_records c WHERE has_id AND c.id = s.id AND feed_date = s.happens_on) AS records,
       NOT m.anonymized AS still_exposed
FROM master_states s JOIN final_master m USING (id)
WHERE NOT s.is_request AND s.was_anonymized
