-- Sales lines per client for the two report categories; zero counts are NULL.
SELECT t.client_id,
       CAST(sum(CASE WHEN n.product_type = 'MEUBLE' AND t.order_id IS NOT NULL THEN 1 END) AS BIGINT) AS ventes_meuble,
       CAST(sum(CASE WHEN n.product_type = 'DECO' AND t.order_id IS NOT NULL THEN 1 END) AS BIGINT) AS ventes_deco
FROM shop_txn t
JOIN nomenclature n ON t.prod_id = n.product_id
WHERE n.product_type IN ('MEUBLE', 'DECO')
GROUP BY t.client_id
ORDER BY t.client_id NULLS LAST
