-- Recency, frequency and monetary value per client as of 2021-01-01.
SELECT client_id,
       CAST(DATE '2021-01-01' - max(CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                                         THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency,
       sum(prod_price * prod_qty) AS monetary
FROM shop_txn
WHERE client_id IS NOT NULL
GROUP BY client_id
