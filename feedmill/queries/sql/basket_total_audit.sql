WITH baskets AS (
    SELECT source_file, line_no, f['/purchases/total_cost'].amount AS stated_total,
           [f['/purchases/products/' || i || '/total'].amount
            FOR i IN range(json_array_length(try_cast(f['/purchases/products'].text AS JSON))::BIGINT)] AS totals
    FROM dated_lines JOIN json_records USING (line_text)
    WHERE dataset = 'transactions' AND f['/purchases/products'].kind = 'array'
        AND f['/purchases/products'].key IS NOT NULL
)
SELECT source_file, line_no, len(totals)::INT AS item_count, stated_total,
       if(list_count(totals) = len(totals), list_sum(totals), NULL) AS items_total,
       items_total - totals[1] AS dropped_total,
       CASE WHEN abs(stated_total - items_total) <= 0.01 THEN 'match' WHEN stated_total <> items_total THEN 'mismatch'
            ELSE 'unchecked' END AS verdict
FROM baskets
