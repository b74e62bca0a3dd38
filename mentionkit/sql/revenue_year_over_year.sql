-- Monthly revenue of 2020 against 2019.
WITH lines AS (
    SELECT CAST(try_strptime(date, '%d-%m-%Y') AS DATE) AS d, prod_price * prod_qty AS amount
    FROM shop_txn
    WHERE regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
),
months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
agg AS (
    SELECT months.month,
           sum(CASE WHEN year(lines.d) = 2019 THEN lines.amount END) AS revenue_2019,
           sum(CASE WHEN year(lines.d) = 2020 THEN lines.amount END) AS revenue_2020
    FROM months LEFT JOIN lines ON month(lines.d) = months.month
    GROUP BY months.month
)
SELECT month, revenue_2019, revenue_2020,
       CASE WHEN revenue_2019 <> 0 THEN (revenue_2020 - revenue_2019) / revenue_2019 END AS growth
FROM agg
