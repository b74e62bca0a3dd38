WITH lines AS (
  SELECT strftime(strptime(date, '%d-%m-%Y'), '%Y-%m') AS month, prod_id FROM shop_txn WHERE date IS NOT NULL AND prod_id IS NOT NULL
), periods AS (
  SELECT month AS period, prod_id FROM lines UNION ALL SELECT month[:4], prod_id FROM lines
), counts AS (
  SELECT period, prod_id, count(*) AS lines FROM periods GROUP BY ALL
)
SELECT period, row_number() OVER (PARTITION BY period ORDER BY lines DESC, prod_id) AS rank, prod_id, lines FROM counts QUALIFY rank <= 10
