-- The messages that are records and name their source file.
SELECT m.*, p.*
FROM raw_messages m JOIN json_records r USING (line_text)
     JOIN source_paths p ON p.source_file = r.f['/_source_file'].key
