SELECT feed_date, coalesce(category, 'unknown') AS category, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(quantity), 0) AS units, coalesce(sum(total_cost), 0) AS revenue
FROM checked_sales WHERE errors = [] GROUP BY ALL
