-- Daily revenue of 2019 with its running total (NULL days add 0).
WITH lines AS (
    SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS sale_date,
           prod_price * prod_qty AS amount
    FROM shop_txn
),
days AS (
    SELECT CAST(range AS DATE) AS date FROM range(DATE '2019-01-01', DATE '2020-01-01', INTERVAL 1 DAY)
),
report AS (
    SELECT days.date, sum(lines.amount) AS revenue
    FROM days LEFT JOIN lines ON lines.sale_date = days.date
    GROUP BY days.date
)
SELECT date, revenue, sum(coalesce(revenue, 0)) OVER (ORDER BY date) AS cumulative
FROM report
