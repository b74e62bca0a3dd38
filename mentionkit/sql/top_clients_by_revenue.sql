-- The 100 clients with the highest revenue, ties by smallest id.
WITH totals AS (
    SELECT client_id, sum(prod_price * prod_qty) AS revenue
    FROM shop_txn WHERE client_id IS NOT NULL GROUP BY client_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, client_id ASC) AS INTEGER) AS rank, client_id, revenue
FROM totals
WHERE revenue IS NOT NULL
ORDER BY revenue DESC, client_id ASC
LIMIT 100
