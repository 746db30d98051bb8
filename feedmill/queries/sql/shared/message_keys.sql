-- The messages that the feeds become, without their values, whose spelling is free.
SELECT dataset AS topic, source_file, row_number()
       OVER (PARTITION BY dataset, source_file ORDER BY line_no) - 1 AS record_pos,
       coalesce(f['/id'].key, f['/sku'].key, f['/transaction_id'].key, f['/customer-id'].key, f['/email'].key,
                record_pos::VARCHAR) AS msg_key,
       line_text
FROM feed_lines JOIN json_records USING (line_text)
