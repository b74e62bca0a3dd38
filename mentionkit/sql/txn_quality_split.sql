-- Every sales line with the first quarantine reason that applies, NULL when clean.
SELECT t.order_id, t.src_file,
       CASE WHEN NOT coalesce(regexp_full_match(t.date, '[0-9]{2}-[0-9]{2}-[0-9]{4}'), false)
                 OR try_strptime(t.date, '%d-%m-%Y') IS NULL THEN 'no_date'
            WHEN t.prod_price IS NULL OR t.prod_qty IS NULL THEN 'no_amount'
            WHEN t.client_id IS NULL THEN 'no_client'
            WHEN t.prod_id IS NULL THEN 'no_product'
            WHEN NOT EXISTS (SELECT 1 FROM nomenclature n WHERE n.product_id = t.prod_id) THEN 'unknown_product'
            WHEN t.prod_qty < 0 THEN 'return'
       END AS reason
FROM shop_txn t
