-- Days where a stand-in report (without orders divisible by 50) disagrees with the recomputation.
WITH lines AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS sale_date,
           prod_price * prod_qty AS amount
    FROM shop_txn
),
days AS (
    SELECT CAST(range AS DATE) AS date FROM range(DATE '2019-01-01', DATE '2020-01-01', INTERVAL 1 DAY)
),
report AS (
    SELECT days.date, coalesce(sum(l.amount), 0) AS actual
    FROM days LEFT JOIN (SELECT * FROM lines WHERE order_id % 50 <> 0) l ON l.sale_date = days.date
    GROUP BY days.date
),
expected AS (
    SELECT sale_date AS date, coalesce(sum(amount), 0) AS expected
    FROM lines WHERE sale_date IS NOT NULL GROUP BY sale_date
)
SELECT coalesce(e.date, r.date) AS date, e.expected, r.actual,
       CASE WHEN r.date IS NULL THEN 'missing' WHEN e.date IS NULL THEN 'extra' ELSE 'changed' END AS status
FROM expected e FULL OUTER JOIN report r ON e.date = r.date
WHERE r.date IS NULL
   OR (e.date IS NULL AND r.actual <> 0)
   OR (e.date IS NOT NULL AND r.date IS NOT NULL AND e.expected <> r.actual)
