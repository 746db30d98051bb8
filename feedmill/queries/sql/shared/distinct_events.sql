-- Every run event once. A duration that is not finite reads as null.
SELECT DISTINCT * REPLACE (coalesce(dataset, 'unknown') AS dataset,
       if(isfinite(duration_s), duration_s, NULL) AS duration_s)
FROM run_events
