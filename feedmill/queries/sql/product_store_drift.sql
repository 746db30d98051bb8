WITH listed AS (
    SELECT sku, price, feed_date FROM product_records WHERE has_sku AND errors = []
    QUALIFY arrival = max(arrival) OVER (PARTITION BY sku)
)
SELECT coalesce(s.sku, l.sku) AS sku, s.price AS stored_price, l.price AS listed_price, l.feed_date AS listed_on,
       CASE WHEN s.sku IS NULL THEN 'not_stored' WHEN l.sku IS NULL THEN 'not_listed'
            ELSE 'price_differs' END AS finding
FROM stored_products s FULL JOIN listed l ON s.sku = l.sku
WHERE (s.price = l.price) IS NOT TRUE
