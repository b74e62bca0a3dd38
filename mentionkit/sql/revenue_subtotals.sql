WITH paired AS (
  SELECT date_trunc('month', strptime(t.date, '%d-%m-%Y'))::DATE AS month, n.product_type, t.prod_price * t.prod_qty AS amount, t.client_id
  FROM shop_txn t LEFT JOIN nomenclature n ON t.prod_id = n.product_id WHERE t.date IS NOT NULL
)
SELECT ['month_type', 'month', 'type', 'total'][GROUPING(month, product_type) + 1], month, product_type, sum(amount), count(*), count(DISTINCT client_id)
FROM paired GROUP BY CUBE (month, product_type) HAVING count(*) > 0
