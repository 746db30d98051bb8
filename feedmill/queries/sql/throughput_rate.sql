SELECT to_timestamp((floor(epoch(event_time) / 60) + ahead) * 60) AS window_end, dataset, status,
       coalesce(sum(e.records), 0)::BIGINT AS records, coalesce(sum(e.records), 0) / 300 AS per_second
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS ahead FROM distinct_events) e
GROUP BY ALL
