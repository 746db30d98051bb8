SELECT sku, (row_number() OVER (PARTITION BY sku ORDER BY arrival))::INT AS change_no, feed_date, feed_hour,
       old_price, price AS new_price, (price - old_price)::DOUBLE / old_price::DOUBLE AS change_ratio
FROM (SELECT *, lag(price) OVER (PARTITION BY sku ORDER BY arrival) AS old_price FROM product_records WHERE has_sku
     AND errors = [])
WHERE price <> old_price
