-- For every run and upsert key, the rows of its batch and the stored rows that they replace.
WITH loaded (table_name, key_value, run_time, extracted_at) AS (
    SELECT 'customer_info', cst_id::TEXT, dwh_create_date, extracted_at FROM customer_batches
    UNION ALL SELECT 'product_info', prd_id::TEXT, dwh_create_date, extracted_at
    FROM product_batches
    UNION ALL SELECT 'sales_info', sales_order_id, dwh_create_date, extracted_at FROM sales_batches
    UNION ALL SELECT 'erp_cust_az12', cst_id, dwh_create_date, extracted_at FROM demographic_batches
    UNION ALL SELECT 'erp_loc_a101', cid, dwh_create_date, extracted_at FROM location_batches
    UNION ALL SELECT 'erp_px_cat_g1v2', id, dwh_create_date, extracted_at FROM category_batches
)
SELECT
    table_name, run_time, key_value,
    lag(count(key_value), 1, 0) OVER (PARTITION BY table_name, key_value ORDER BY run_time)
        AS stored_rows,
    count(*) AS batch_rows,
    max(extracted_at) AS newest
FROM loaded
GROUP BY table_name, run_time, key_value
