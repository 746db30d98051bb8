-- Each scraped sample's increase over the one before it in its series.
WITH samples AS (
    SELECT process_name, metric, dataset, operation, status, le, scraped_at, max(sample_value) AS reading
    FROM metric_scrapes WHERE sample_value IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT *, lag(reading) OVER (PARTITION BY process_name, metric, dataset, operation, status,
           le ORDER BY scraped_at) AS earlier
    FROM samples
)
SELECT metric, to_timestamp(floor(epoch(scraped_at) / 300) * 300) AS window_start,
       coalesce(dataset, 'unknown') AS dataset,
       coalesce(operation, 'unknown') AS operation, coalesce(status, 'unknown') AS status, le,
       if(reading < earlier, reading, reading - earlier) AS increase
FROM steps WHERE earlier IS NOT NULL
