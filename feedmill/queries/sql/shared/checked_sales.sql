-- The priced sales with their errors.
SELECT *, (price::DECIMAL(19,6) * quantity)::DECIMAL(38,12) AS expected_cost, total_cost - expected_cost AS difference,
       CASE WHEN shape_errors <> [] OR NOT listed THEN shape_errors
            WHEN difference IS NULL THEN ['Invalid cost or quantity format']
            WHEN abs(difference) <= 0.01 THEN []
            ELSE ['Total cost ' || regexp_replace(total_cost::VARCHAR, '0{0,4}$', '')
                  || ' does not match expected cost ' || regexp_replace(expected_cost::VARCHAR, '0{0,10}$', '')] END
                      AS errors
FROM priced_sales
