-- Per client up to five products it never bought, ranked by how often they are ordered with what it bought.
WITH lines AS (
    SELECT order_id, client_id, prod_id FROM shop_txn WHERE prod_id IN (SELECT product_id FROM nomenclature)
),
items AS (SELECT DISTINCT order_id, prod_id FROM lines),
strengths AS (
    SELECT a.prod_id, b.prod_id AS companion, count(*) AS orders
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.prod_id <> b.prod_id
    GROUP BY 1, 2
),
companions AS (
    SELECT * FROM strengths
    QUALIFY row_number() OVER (PARTITION BY prod_id ORDER BY orders DESC, companion) <= 20
),
bought AS (SELECT DISTINCT client_id, prod_id FROM lines WHERE client_id IS NOT NULL),
scores AS (
    SELECT client_id, companion AS prod_id, sum(orders)::BIGINT AS score
    FROM bought JOIN companions USING (prod_id)
    GROUP BY 1, 2
)
SELECT client_id, (row_number() OVER (PARTITION BY client_id ORDER BY score DESC, prod_id))::INTEGER AS rank, prod_id, score
FROM scores ANTI JOIN bought USING (client_id, prod_id)
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY score DESC, prod_id) <= 5
