SELECT window_start, dataset, status, sum(s.increase)::BIGINT AS increase, sum(s.increase) / 300 AS per_second
FROM sample_increases s WHERE metric = 'records_processed_total' GROUP BY ALL
