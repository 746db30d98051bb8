-- Whether each record has all five keys of a sale and, if not, the path of its basket.
SELECT *, list_has_all(field_names, ['transaction_id', 'customer_id', 'sku', 'quantity', 'total_cost']) AS flat,
       CASE WHEN flat THEN NULL
            WHEN f['/purchases/products'].key IS NOT NULL THEN '/purchases/products'
            WHEN f['/items'].key IS NOT NULL THEN '/items' END AS basket,
       f[basket].kind AS basket_kind
FROM json_records
