-- The transaction table: parsed sale date and the typed line columns.
SELECT CAST(try_strptime(date, '%d-%m-%Y') AS DATE) AS date, order_id, client_id, prod_id, prod_price, prod_qty
FROM shop_txn
