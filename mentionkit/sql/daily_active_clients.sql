-- Exact distinct clients and orders per parsed sale date.
WITH lines AS (
    SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                 AND year(try_strptime(date, '%d-%m-%Y')) >= 1
                THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS sale_date,
           client_id, order_id
    FROM shop_txn
)
SELECT sale_date AS date, count(DISTINCT client_id) AS clients, count(DISTINCT order_id) AS orders
FROM lines
WHERE sale_date IS NOT NULL
GROUP BY sale_date
