SELECT dataset, feed_date, feed_hour, count(*) AS processed, count(*) FILTER (errors = []) AS valid,
       processed - valid AS invalid, count(*) FILTER (errors IS NULL) AS malformed
FROM checked_lines GROUP BY dataset, feed_date, feed_hour
