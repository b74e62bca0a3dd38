-- Long-form line counts per client and raw product type.
SELECT t.client_id, n.product_type, count(t.order_id) AS order_count
FROM shop_txn t
JOIN nomenclature n ON t.prod_id = n.product_id
GROUP BY t.client_id, n.product_type
