WITH entries AS (
    SELECT id, first_name, last_name, email, 0 AS arrival, NULL AS valid_from FROM stored_customers
    UNION ALL
    SELECT id, first_name, last_name, email, arrival, to_timestamp(epoch(feed_date) + 3600 * feed_hour)
    FROM customer_records WHERE has_id
),
changes AS (
    SELECT * FROM entries
    QUALIFY [first_name, last_name, email] IS DISTINCT FROM lag([first_name, last_name, email])
        OVER (PARTITION BY id ORDER BY arrival)
)
SELECT id, (row_number() OVER in_order)::INT AS version_no, first_name, last_name, email, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY id ORDER BY arrival)
