WITH sold AS (
    SELECT DISTINCT feed_date, sku, if(feed_date IN (SELECT feed_date FROM daily_product_catalog), NULL,
           sku) AS store_sku
    FROM sale_records WHERE sku IS NOT NULL
)
SELECT sold.feed_date, sold.sku,
       CASE WHEN c.sku IS NOT NULL THEN 'catalog' WHEN s.sku IS NOT NULL THEN 'store' ELSE 'none' END AS found_in,
       coalesce(c.name, s.name) AS name, coalesce(c.category, s.category) AS category,
       coalesce(c.price, s.price) AS price
FROM sold
LEFT JOIN daily_product_catalog c ON c.feed_date = sold.feed_date AND c.sku = sold.sku
LEFT JOIN stored_products s ON s.sku = store_sku
