-- (client, category) pairs where a stand-in report (without orders divisible by 50) disagrees.
WITH joined AS (
    SELECT t.order_id, t.client_id, n.product_type AS category
    FROM shop_txn t JOIN nomenclature n ON t.prod_id = n.product_id
    WHERE n.product_type IN ('MEUBLE', 'DECO')
),
expected AS (SELECT client_id, category, count(order_id) AS v FROM joined GROUP BY 1, 2),
actual AS (SELECT client_id, category, count(order_id) AS v FROM joined WHERE order_id % 50 <> 0 GROUP BY 1, 2),
expected_clients AS (SELECT DISTINCT client_id, true AS present FROM joined),
actual_clients AS (SELECT DISTINCT client_id, true AS present FROM joined WHERE order_id % 50 <> 0),
pairs AS (
    SELECT client_id, category FROM (SELECT client_id FROM expected_clients UNION SELECT client_id FROM actual_clients),
           (VALUES ('MEUBLE'), ('DECO')) c(category)
)
SELECT p.client_id, p.category,
       CAST(coalesce(e.v, 0) AS BIGINT) AS expected, CAST(coalesce(a.v, 0) AS BIGINT) AS actual,
       CASE WHEN ac.present IS NULL THEN 'missing' WHEN ec.present IS NULL THEN 'extra' ELSE 'changed' END AS status
FROM pairs p
LEFT JOIN expected e ON e.client_id IS NOT DISTINCT FROM p.client_id AND e.category = p.category
LEFT JOIN actual a ON a.client_id IS NOT DISTINCT FROM p.client_id AND a.category = p.category
LEFT JOIN expected_clients ec ON ec.client_id IS NOT DISTINCT FROM p.client_id
LEFT JOIN actual_clients ac ON ac.client_id IS NOT DISTINCT FROM p.client_id
WHERE coalesce(e.v, 0) <> coalesce(a.v, 0)
