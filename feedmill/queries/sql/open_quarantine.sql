SELECT dataset, record_id, max(feed_date) AS quarantined_on, arg_max(found, arrival) AS errors,
       count(*) FILTER (found <> []) AS quarantined, max(feed_date) FILTER (found = []) AS last_valid_on,
       if(last_valid_on IS NULL, 'never_valid', 'regressed') AS standing
FROM (SELECT dataset, id AS record_id, feed_date, arrival, errors AS found FROM customer_records WHERE has_id
      UNION ALL SELECT dataset, sku, feed_date, arrival, errors FROM product_records WHERE has_sku)
GROUP BY dataset, record_id HAVING arg_max(found, arrival) <> []
