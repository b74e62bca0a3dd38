-- Lines, distinct products and amount per order.
SELECT order_id, count(*) AS lines, count(DISTINCT prod_id) AS products, sum(prod_price * prod_qty) AS amount
FROM shop_txn
GROUP BY order_id
