WITH totals AS (
    SELECT dataset, source_file, count(*) AS invalid_lines FROM checked_lines
    WHERE dataset = 'transactions' AND errors IS DISTINCT FROM [] GROUP BY ALL
)
SELECT source_file, (row_number() OVER (PARTITION BY source_file ORDER BY line_no, error_no))::INT AS sample_no,
       line_no, message, invalid_lines, invalid_lines < 5 AS few_invalid
FROM validation_error_log JOIN totals USING (dataset, source_file)
QUALIFY sample_no <= 5
