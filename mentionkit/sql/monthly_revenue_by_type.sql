-- Monthly revenue per raw product type; unknown products under NULL.
WITH lines AS (
    SELECT CAST(date_trunc('month', CAST(try_strptime(date, '%d-%m-%Y') AS DATE)) AS DATE) AS month,
           prod_id, prod_price * prod_qty AS amount
    FROM shop_txn
    WHERE regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND try_strptime(date, '%d-%m-%Y') IS NOT NULL
)
SELECT l.month, n.product_type, sum(l.amount) AS revenue, count(*) AS lines
FROM lines l LEFT JOIN nomenclature n ON l.prod_id = n.product_id
GROUP BY l.month, n.product_type
