-- The client category report as written text fields, NULL as \N.
WITH report AS (
    SELECT t.client_id,
           CAST(sum(CASE WHEN n.product_type = 'MEUBLE' AND t.order_id IS NOT NULL THEN 1 END) AS BIGINT) AS m,
           CAST(sum(CASE WHEN n.product_type = 'DECO' AND t.order_id IS NOT NULL THEN 1 END) AS BIGINT) AS d
    FROM shop_txn t JOIN nomenclature n ON t.prod_id = n.product_id
    WHERE n.product_type IN ('MEUBLE', 'DECO')
    GROUP BY t.client_id
)
SELECT coalesce(CAST(client_id AS VARCHAR), '\N') AS client_id,
       coalesce(CAST(m AS VARCHAR), '\N') AS ventes_meuble,
       coalesce(CAST(d AS VARCHAR), '\N') AS ventes_deco
FROM report
