-- Revenue per parsed sale date, NULL dates forming one group.
SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
             AND year(try_strptime(date, '%d-%m-%Y')) >= 1
            THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS date,
       sum(prod_price * prod_qty) AS revenue
FROM shop_txn
GROUP BY 1
