SELECT feed_date, feed_hour, sku, name, category, price, popularity
FROM product_records
WHERE errors = [] AND row(feed_date, feed_hour) = (SELECT max(row(feed_date, feed_hour)) FROM dated_lines
    WHERE dataset = 'products')
