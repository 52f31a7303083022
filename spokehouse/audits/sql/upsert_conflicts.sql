SELECT * EXCLUDE (newest) FROM batch_keys
WHERE stored_rows > 0 AND batch_rows > 1 AND table_name NOT IN ('customer_info', 'erp_px_cat_g1v2')
