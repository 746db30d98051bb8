-- The requests of each hour and the rewrites that the successful ones cause.
SELECT feed_date, feed_hour, count(*) AS processed, count(*) FILTER (r.successful) AS successful,
       count(*) FILTER (NOT r.successful) AS failed,
       coalesce(sum(rewrites) FILTER (r.successful), 0)::BIGINT AS records_anonymized
FROM request_lines r
LEFT JOIN (SELECT arrival, count(*) AS rewrites FROM master_states WHERE matched_by IS NOT NULL
    GROUP BY arrival) USING (arrival)
GROUP BY feed_date, feed_hour
