SELECT feed_date, if(successful, 'successful', 'failed') AS outcome, count(*) AS requests,
       count(*) FILTER (NOT actionable) AS naming_nobody,
       count(*) FILTER (errors = ['Invalid email format']) AS bad_addresses
FROM request_lines GROUP BY ALL
