WITH labelled AS (
    SELECT *, unnest(['all', printf('%02d', feed_hour)]) AS hour_label FROM write_stats
    UNION ALL BY NAME
    SELECT unnest(generate_series(min(feed_date), max(feed_date) + 1, INTERVAL 1 DAY))::DATE AS feed_date,
           'all' AS hour_label
    FROM dated_lines
)
SELECT feed_date, hour_label, list_sort(list_distinct(list(dataset))) AS datasets,
       coalesce(sum(processed), 0)::BIGINT AS total_records, coalesce(sum(valid), 0)::BIGINT AS valid_records,
       coalesce(sum(invalid), 0)::BIGINT AS invalid_records,
       coalesce(sum(records_anonymized), 0)::BIGINT AS anonymized_records
FROM labelled GROUP BY feed_date, hour_label
