-- Sales lines present more than once, NULLs equal.
SELECT order_id, date, prod_price, prod_qty, client_id, prod_id, src_file, count(*) AS copies
FROM shop_txn
GROUP BY ALL
HAVING count(*) >= 2
