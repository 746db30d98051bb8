WITH hours AS (SELECT dataset, feed_date, feed_hour, count(*) AS n FROM dated_lines GROUP BY ALL),
expected AS (
    SELECT dataset, feed_hour, median(n) AS usual_lines FROM hours h GROUP BY dataset, feed_hour
    HAVING 2 * count(*) > (SELECT count(DISTINCT feed_date) FROM hours WHERE dataset = h.dataset)
),
slots AS (
    SELECT *, unnest((SELECT generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY) FROM hours))::DATE
           AS feed_date
    FROM expected
)
SELECT dataset, feed_date, feed_hour, coalesce(n, 0) AS line_count, usual_lines,
       if(n IS NULL, 'missing', 'thin') AS finding
FROM slots LEFT JOIN hours USING (dataset, feed_date, feed_hour)
WHERE coalesce(n, 0) < usual_lines / 4
