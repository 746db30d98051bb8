WITH totals AS (SELECT dataset, count(*) AS all_records, min(feed_date) AS began FROM dated_lines WHERE is_record
    GROUP BY dataset)
SELECT dataset, name AS field_name, kind AS json_type, count(*) AS records, count(*) / all_records AS share,
       min(feed_date) AS first_date, max(feed_date) AS last_date, min(feed_date) > began AS is_new
FROM dated_lines JOIN json_fields USING (line_text) JOIN totals USING (dataset)
WHERE depth = 1
GROUP BY dataset, name, kind, all_records, began
