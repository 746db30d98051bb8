WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS holders
           FROM (SELECT DISTINCT source_file, line_no, sku FROM valid_items)
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets, a.holders AS baskets_a, b.holders AS baskets_b,
       count(*) * (SELECT count(DISTINCT row(source_file, line_no)) FROM members) / (a.holders * b.holders) AS lift
FROM members a JOIN members b USING (source_file, line_no)
WHERE a.sku < b.sku
GROUP BY a.sku, b.sku, a.holders, b.holders HAVING count(*) >= 3
