-- Every line with its date and hour, its place in arrival order, and whether it is a record.
SELECT dataset, source_file, line_no, line_text, feed_date, feed_hour, is_object IS TRUE AS is_record,
       is_object IS NOT NULL AS is_json,
       row_number() OVER (ORDER BY feed_date, feed_hour, hour_width, source_file, line_no) AS arrival
FROM raw_lines JOIN source_paths USING (source_file) LEFT JOIN json_texts USING (line_text)
