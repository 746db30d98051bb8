SELECT feed_date, id, feed_hour, first_name, last_name, email, count(*) OVER same_day AS versions
FROM customer_records WHERE has_id
WINDOW same_day AS (PARTITION BY feed_date, id)
QUALIFY arrival = max(arrival) OVER same_day
