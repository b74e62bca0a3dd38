WITH prices AS (
  SELECT product_id, strptime(regexp_extract(src_file, '_(\d{4}_\d{2})', 1), '%Y_%m')::DATE AS month, max(unit_price) AS price
  FROM price_list WHERE unit_price IS NOT NULL AND NOT isnan(unit_price) GROUP BY ALL
), sales AS (
  SELECT date_trunc('month', strptime(date, '%d-%m-%Y'))::DATE AS month, prod_id, prod_price, prod_qty
  FROM shop_txn WHERE date IS NOT NULL AND prod_price IS NOT NULL AND prod_qty IS NOT NULL
), priced AS (
  SELECT s.*, p.price FROM sales s ASOF LEFT JOIN prices p ON s.prod_id = p.product_id AND s.month >= p.month
)
SELECT month, count(price), sum(prod_price * prod_qty) FILTER (price IS NOT NULL), sum(price * prod_qty), count(*) - count(price)
FROM priced GROUP BY month
