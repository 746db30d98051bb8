-- Each distinct record with a map f from path to field. An absent field is null in it.
SELECT line_text,
       map_from_entries(list((path, {kind: kind, text: text, key: if(filled, text, NULL), number: number,
           amount: amount}))
                        FILTER (path IS NOT NULL)) AS f,
       coalesce(list(name ORDER BY name) FILTER (depth = 1), []) AS field_names,
       arg_min(text, place) FILTER (depth = 1 AND kind = 'string' AND name LIKE '%id') AS leftmost_id,
       arg_min(text, place) FILTER (depth = 1 AND kind = 'string' AND regexp_matches(name, '^(customer|user)'))
           AS leftmost_customer
FROM json_texts LEFT JOIN json_fields USING (line_text)
WHERE is_object
GROUP BY line_text
