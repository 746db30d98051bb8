SELECT to_timestamp(floor(epoch(event_time) / 300) * 300) AS window_start, dataset, operation,
       count(*) AS events, quantile_cont(duration_s, 0.95) AS p95_seconds
FROM distinct_events WHERE duration_s IS NOT NULL GROUP BY ALL
