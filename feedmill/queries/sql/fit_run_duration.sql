SELECT operation, count(*) AS events,
       if(count(DISTINCT records) > 1, regr_intercept(duration_s, records), NULL) AS base_seconds,
       if(count(DISTINCT records) > 1, regr_slope(duration_s, records), NULL) AS seconds_per_record,
       if(count(DISTINCT records) > 1 AND count(DISTINCT duration_s) > 1, regr_r2(duration_s, records),
           NULL) AS r_squared
FROM distinct_events WHERE records IS NOT NULL AND duration_s IS NOT NULL GROUP BY operation
