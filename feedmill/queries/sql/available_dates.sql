SELECT feed_date, (row_number() OVER (ORDER BY feed_date))::INT AS date_no, count(DISTINCT source_file) AS files
FROM dated_lines GROUP BY feed_date
