WITH prices AS (
  SELECT product_id, src_file, max(unit_price) AS price FROM price_list
  WHERE unit_price IS NOT NULL AND NOT isnan(unit_price) GROUP BY ALL
), compared AS (
  SELECT *, lag(src_file) OVER w AS previous_file, lag(price) OVER w AS previous_price
  FROM prices WINDOW w AS (PARTITION BY product_id ORDER BY src_file)
)
SELECT product_id, src_file, previous_file, previous_price, price FROM compared WHERE price <> previous_price
