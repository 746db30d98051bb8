SELECT feed_date, sku, feed_hour, name, category, price, popularity, count(*) OVER listing AS listings
FROM product_records WHERE has_sku
WINDOW listing AS (PARTITION BY feed_date, sku)
QUALIFY arrival = max(arrival) OVER listing
