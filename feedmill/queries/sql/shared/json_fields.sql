-- Every value in a record under a path such as /items/0/sku. A repeated key has its first place and last value.
WITH RECURSIVE walk(line_text, path, depth, name, place, content) AS (
    SELECT line_text, '', 0, '', 0::BIGINT, try_cast(line_text AS JSON) FROM json_texts WHERE is_object
    UNION ALL
    SELECT w.line_text, w.path || '/' || replace(e.key, '/', '~1'), w.depth + 1, e.key,
           min(e.id)::BIGINT, arg_max(coalesce(e.value, 'null'::JSON), e.id)
    FROM (SELECT * FROM walk WHERE json_type(content) IN ('OBJECT', 'ARRAY')) w, json_each(w.content) e
    GROUP BY ALL
),
typed AS (
    SELECT * EXCLUDE (content), content ->> '$' AS text,
           CASE json_type(content) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
    FROM walk WHERE depth > 0
)
SELECT *,
       CASE kind WHEN 'null' THEN false WHEN 'string' THEN text <> '' WHEN 'number' THEN try_cast(text AS DOUBLE) <> 0
            ELSE text NOT IN ('false', '[]', '{}') END AS filled,
       CASE WHEN regexp_full_match(text, ' *-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
             AND abs(try_cast(text AS DOUBLE)) < 1e12 THEN try_cast(text AS DOUBLE) END AS number,
       CASE WHEN abs(number) < 1e-7 THEN 0 WHEN number IS NOT NULL THEN try_cast(text AS DECIMAL(18,6)) END AS amount
FROM typed
