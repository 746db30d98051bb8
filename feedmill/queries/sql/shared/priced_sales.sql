-- The dated sales beside their date's catalog.
SELECT s.*, c.price, c.category, c.sku IS NOT NULL AS listed
FROM sale_records s LEFT JOIN daily_product_catalog c ON c.feed_date = s.feed_date AND c.sku = s.sku
