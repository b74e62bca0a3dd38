-- Revenue, distinct orders and lines per client.
SELECT client_id, sum(prod_price * prod_qty) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS lines
FROM shop_txn
GROUP BY client_id
