-- The elements of list baskets that are objects.
WITH elements AS (
    SELECT line_text, try_cast(name AS INT) + 1 AS item_no, f[path || '/sku'] AS s, f[path || '/product_id'] AS p,
           f[path || '/quantity'] AS q, f[path || '/price'] AS price, f[path || '/total'] AS t
    FROM sale_shapes JOIN json_fields USING (line_text)
    WHERE basket_kind = 'array' AND path = basket || '/' || name AND kind = 'object'
)
SELECT line_text, item_no, coalesce(s.key, p.key, 'unknown') AS sku,
       if(q IS NULL, 1, q.amount) AS quantity, q IS NULL OR q.text IS NOT NULL AS has_quantity,
       CASE WHEN t IS NOT NULL THEN t.amount
            WHEN price IS NOT NULL THEN try_cast(price.amount::DECIMAL(19,6) * quantity AS DECIMAL(18,6))
            ELSE 0 END AS total,
       CASE WHEN t IS NOT NULL THEN t.text IS NOT NULL
            WHEN price IS NOT NULL THEN price.amount IS NOT NULL AND quantity IS NOT NULL
            ELSE true END AS has_total
FROM elements
