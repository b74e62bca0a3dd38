-- Pairs of products bought in the same order.
WITH items AS (SELECT DISTINCT order_id, prod_id FROM shop_txn WHERE prod_id IS NOT NULL)
SELECT a.prod_id AS product_a, b.prod_id AS product_b, count(*) AS orders
FROM items a JOIN items b ON a.order_id = b.order_id AND a.prod_id < b.prod_id
GROUP BY 1, 2
