-- Revenue and lines per parsed sale date over all batches.
WITH lines AS (
    SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS sale_date,
           prod_price * prod_qty AS amount
    FROM shop_txn
)
SELECT sale_date AS date, sum(amount) AS revenue, count(*) AS lines
FROM lines WHERE sale_date IS NOT NULL
GROUP BY sale_date
