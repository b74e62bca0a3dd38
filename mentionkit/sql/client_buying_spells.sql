WITH lines AS (
  SELECT client_id, strptime(date, '%d-%m-%Y')::DATE AS day, order_id, prod_price * prod_qty AS amount
  FROM shop_txn WHERE client_id IS NOT NULL AND date IS NOT NULL
), marked AS (
  SELECT *, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS pause FROM lines
), numbered AS (
  SELECT *, count(*) FILTER (pause IS NULL OR pause > 30) OVER (PARTITION BY client_id ORDER BY day) AS spell FROM marked
), spells AS (
  SELECT client_id, min(day) AS first, max(day) AS last, count(DISTINCT order_id) AS orders, sum(amount) AS revenue
  FROM numbered GROUP BY client_id, spell
)
SELECT client_id, first, last, orders, revenue, first - lag(last) OVER (PARTITION BY client_id ORDER BY first) FROM spells
