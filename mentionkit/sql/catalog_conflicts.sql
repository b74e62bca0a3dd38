-- Catalogue ids listed more than once, with their distinct non-NULL types.
SELECT product_id,
       count(*) AS rows,
       coalesce(list_sort(list(DISTINCT product_type) FILTER (WHERE product_type IS NOT NULL)), []) AS types,
       len(coalesce(list(DISTINCT product_type) FILTER (WHERE product_type IS NOT NULL), [])) > 1 AS conflicting
FROM nomenclature
GROUP BY product_id
HAVING count(*) >= 2
