WITH buckets AS (
    SELECT window_start, dataset, operation, try_cast(le AS DOUBLE) AS bound, sum(increase) AS held
    FROM sample_increases
    WHERE metric = 'processing_time_seconds_bucket' AND regexp_full_match(le, '-?[0-9]+(\.[0-9]+)?|\+Inf')
    GROUP BY ALL
),
histograms AS (
    SELECT window_start, dataset, operation, sum(held) FILTER (isinf(bound)) AS total,
           [0] || list(bound ORDER BY bound) AS bounds, [0] || list(held ORDER BY bound) AS sums
    FROM buckets GROUP BY ALL
)
SELECT window_start, dataset, operation, total::BIGINT AS calls,
       bounds[u - 1] + if(isinf(bounds[u]), 0,
           (bounds[u] - bounds[u - 1]) * (0.95 * total - sums[u - 1]) / (sums[u] - sums[u - 1]))
           AS p95_seconds
FROM (SELECT *, list_position([100 * s >= 95 * total FOR s IN sums], true) AS u FROM histograms WHERE total > 0)
