WITH last_records AS (
    SELECT id, line_text FROM customer_records WHERE has_id QUALIFY arrival = max(arrival) OVER (PARTITION BY id)
)
SELECT name AS field_name, kind AS json_type, count(*) AS customers
FROM final_master m LEFT JOIN last_records r USING (id) LEFT JOIN stored_customers s USING (id)
JOIN json_fields j ON j.line_text = coalesce(r.line_text, s.other_fields)
WHERE m.anonymized AND depth = 1 AND filled AND name NOT IN ('id', 'first_name', 'last_name', 'email')
GROUP BY ALL
