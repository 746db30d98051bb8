SELECT feed_date, arg_min(source_file, arrival) FILTER (dataset = 'products') AS source_file,
       min(feed_hour) FILTER (dataset = 'products') AS feed_hour
FROM dated_lines GROUP BY feed_date
