-- The catalogue table, unchanged.
SELECT product_id, product_type, product_name FROM nomenclature
