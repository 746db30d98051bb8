-- Each record read as a sale, normalized.
WITH named AS (
    SELECT *, coalesce(f['/transaction_id'], f['/id']) AS own_id,
           coalesce(f['/customer_id'], f['/customer/id'], f['/user_id']) AS own_customer,
           coalesce(f['/total_cost'], f['/price']) AS own_total
    FROM sale_shapes
),
chosen AS (
    SELECT s.line_text, basket_kind,
           flat OR ((own_id IS NOT NULL OR leftmost_id IS NOT NULL) AND f['/purchases'].kind IS DISTINCT FROM 'null'
                    AND CASE WHEN basket IS NULL THEN f['/sku'] IS NOT NULL
                             ELSE basket_kind <> 'array' OR i.item_no IS NOT NULL END) AS normalized,
           if(own_id IS NULL, leftmost_id, own_id.text) AS the_id,
           if(own_customer IS NULL, coalesce(leftmost_customer, 'unknown'), own_customer.text) AS the_customer,
           if(basket IS NULL, f['/sku'].text, i.sku) AS the_sku,
           if(basket IS NULL, if(f['/quantity'] IS NULL, 1, f['/quantity'].amount), i.quantity) AS the_quantity,
           if(basket IS NULL, if(own_total IS NULL, 0, own_total.amount), i.total) AS the_total,
           if(basket IS NULL, f['/quantity'].kind IS DISTINCT FROM 'null', i.has_quantity) AS quantity_given,
           if(basket IS NULL, own_total.kind IS DISTINCT FROM 'null', i.has_total) AS total_given
    FROM named s LEFT JOIN basket_items i ON i.line_text = s.line_text AND i.item_no = 1
)
SELECT line_text, normalized, basket_kind IS NOT DISTINCT FROM 'array' AS has_list,
       if(normalized, the_id, NULL) AS transaction_id, if(normalized, the_customer, NULL) AS customer_id,
       if(normalized, the_sku, NULL) AS sku, if(normalized, the_quantity, NULL) AS quantity,
       if(normalized, the_total, NULL) AS total_cost,
       CASE WHEN NOT normalized THEN ['Could not normalize transaction structure']
            ELSE ['Missing required field: ' || n FOR n IN [
                      if(the_id IS NULL, 'transaction_id', NULL), if(the_customer IS NULL, 'customer_id', NULL),
                      if(the_sku IS NULL, 'sku', NULL), if(quantity_given, NULL, 'quantity'),
                      if(total_given, NULL, 'total_cost')] IF n IS NOT NULL] END AS shape_errors
FROM chosen
