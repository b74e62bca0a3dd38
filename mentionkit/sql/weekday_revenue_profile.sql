-- Mean day revenue per ISO weekday over 2019-2020, empty days as 0.
WITH lines AS (
    SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                 AND year(try_strptime(date, '%d-%m-%Y')) >= 1
                THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS sale_date,
           prod_price * prod_qty AS amount
    FROM shop_txn
    WHERE prod_price IS NOT NULL AND prod_qty IS NOT NULL
),
days AS (
    SELECT CAST(range AS DATE) AS date FROM range(DATE '2019-01-01', DATE '2021-01-01', INTERVAL 1 DAY)
),
daily AS (
    SELECT days.date, coalesce(sum(lines.amount), 0) AS revenue
    FROM days LEFT JOIN lines ON lines.sale_date = days.date
    GROUP BY days.date
)
SELECT CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS days, avg(revenue) AS avg_revenue
FROM daily
GROUP BY 1
