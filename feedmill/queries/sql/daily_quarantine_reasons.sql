WITH sized AS (SELECT *, count(*) OVER (PARTITION BY feed_date, dataset) AS all_lines FROM checked_lines),
reasons AS (
    SELECT *, unnest(CASE WHEN errors IS NULL THEN ['Malformed line'] WHEN errors = [] THEN ['Valid']
           ELSE errors END) AS message
    FROM sized
)
SELECT feed_date, dataset, if(message LIKE 'Total cost %', 'Cost mismatch', message) AS reason,
       count(*) AS line_count, count(*) / any_value(all_lines) AS share
FROM reasons GROUP BY ALL
