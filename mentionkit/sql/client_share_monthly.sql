-- Each month's largest client (ties: smallest id) and its share of the month's revenue.
WITH lines AS (
    SELECT date_trunc('month', CAST(try_strptime(date, '%d-%m-%Y') AS DATE)) AS month,
           client_id, prod_price * prod_qty AS amount
    FROM shop_txn
    WHERE regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND try_strptime(date, '%d-%m-%Y') IS NOT NULL
      AND prod_price IS NOT NULL AND prod_qty IS NOT NULL AND client_id IS NOT NULL
),
per_client AS (
    SELECT CAST(month AS DATE) AS month, client_id, sum(amount) AS revenue FROM lines GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, client_id ASC) AS rn,
           sum(revenue) OVER (PARTITION BY month) AS total_revenue
    FROM per_client
)
SELECT month, client_id AS top_client, revenue AS top_revenue, total_revenue,
       CASE WHEN total_revenue <> 0 THEN revenue / total_revenue END AS share
FROM ranked
WHERE rn = 1
