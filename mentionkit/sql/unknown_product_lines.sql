-- Products sold but missing from the catalogue.
SELECT t.prod_id, count(*) AS lines, sum(t.prod_price * t.prod_qty) AS revenue
FROM shop_txn t
WHERE NOT EXISTS (SELECT 1 FROM nomenclature n WHERE n.product_id = t.prod_id)
GROUP BY t.prod_id
