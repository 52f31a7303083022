-- The feed columns of all six feeds, with each row's key as text.
SELECT
    'customer_info' AS table_name, cst_id AS key_value, cdc_lsn, cdc_op, extracted_at, landed_at
FROM customer_info
UNION ALL SELECT 'product_info', prd_id::TEXT, cdc_lsn, cdc_op, extracted_at, landed_at
FROM product_info
UNION ALL SELECT 'sales_info', sls_ord_num, cdc_lsn, cdc_op, extracted_at, landed_at FROM sales_info
UNION ALL SELECT 'erp_cust_az12', cid, cdc_lsn, cdc_op, extracted_at, landed_at FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', cid, cdc_lsn, cdc_op, extracted_at, landed_at FROM erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2', id, cdc_lsn, cdc_op, extracted_at, landed_at
FROM erp_px_cat_g1v2
