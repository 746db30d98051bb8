-- What happens to the master in a backfill: on each date its loads, then the requests that fall due.
SELECT *, row_number() OVER (ORDER BY happens_on, is_request, arrival) AS step
FROM (SELECT false AS is_request, feed_date AS happens_on, arrival, id, first_name, last_name, email
      FROM customer_records WHERE has_id
      UNION ALL BY NAME
      SELECT true AS is_request, due_date AS happens_on, arrival, id_key, email_key FROM request_lines)
