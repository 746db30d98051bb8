SELECT b.*, CASE WHEN id IS NULL THEN 'absent' WHEN anonymized THEN 'masked' ELSE 'clear' END AS standing,
       if(anonymized, NULL, email) AS email
FROM (SELECT customer_id, count(*) AS transactions, coalesce(sum(total_cost), 0) AS revenue,
     min(feed_date) AS first_date,
             max(feed_date) AS last_date, count(DISTINCT feed_date)::INT AS active_days
      FROM checked_sales WHERE errors = [] GROUP BY customer_id) b
LEFT JOIN final_master ON id = customer_id
