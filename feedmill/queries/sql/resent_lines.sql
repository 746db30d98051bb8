SELECT dataset, feed_date, count(*) AS line_count, count(*) FILTER (copy_no = 1) AS new_lines,
       count(*) FILTER (copy_no > 1 AND lag_days = 0) AS resent_same_day,
       count(*) FILTER (lag_days > 0) AS resent_from_earlier, max(lag_days)::INT AS longest_lag_days
FROM (SELECT *, row_number() OVER copies AS copy_no, feed_date - first_value(feed_date) OVER copies AS lag_days
      FROM dated_lines WINDOW copies AS (PARTITION BY dataset, line_text ORDER BY arrival))
GROUP BY dataset, feed_date
