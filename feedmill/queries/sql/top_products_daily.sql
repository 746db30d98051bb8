SELECT feed_date, (row_number() OVER (PARTITION BY feed_date ORDER BY revenue DESC, sku))::INT AS place, sku, name,
       units, revenue
FROM (SELECT feed_date, sku, coalesce(sum(quantity), 0) AS units, coalesce(sum(line_total), 0) AS revenue
     FROM valid_items GROUP BY ALL)
LEFT JOIN daily_product_catalog USING (feed_date, sku)
QUALIFY place <= 10
