-- Day revenue and its trailing seven-day average over 2019-2020.
WITH lines AS (
    SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS sale_date,
           prod_price * prod_qty AS amount
    FROM shop_txn
    WHERE prod_price IS NOT NULL AND prod_qty IS NOT NULL
),
days AS (
    SELECT CAST(range AS DATE) AS date FROM range(DATE '2018-12-26', DATE '2021-01-01', INTERVAL 1 DAY)
),
daily AS (
    SELECT days.date, coalesce(sum(lines.amount), 0) AS revenue
    FROM days LEFT JOIN lines ON lines.sale_date = days.date
    GROUP BY days.date
),
averaged AS (
    SELECT date, revenue, sum(revenue) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
    FROM daily
)
SELECT * FROM averaged WHERE date >= DATE '2019-01-01'
