-- The distinct texts that are exactly one JSON value. DuckDB also accepts trailing commas, NaN and Infinity,
-- so those are looked for outside the strings.
SELECT line_text, starts_with(ltrim(line_text, E' \t\r\n'), '{') AS is_object
FROM (SELECT line_text FROM raw_lines UNION SELECT line_text FROM raw_messages
      UNION SELECT other_fields FROM stored_customers)
WHERE json_valid(line_text)
  AND NOT regexp_matches(regexp_replace(line_text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
