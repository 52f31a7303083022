WITH lefts (join_name, key_value) AS (
    SELECT unnest(['location', 'demographics']), cst_key FROM silver_customer_info
    UNION ALL SELECT 'category', cat_id FROM silver_product_info WHERE prd_end_date IS NULL
    UNION ALL SELECT 'customer', sales_cst_id::TEXT FROM current_order_lines
    UNION ALL SELECT 'product', sales_prd_key FROM current_order_lines
), rights (join_name, key_value) AS (
    SELECT 'location', cid FROM silver_erp_loc
    UNION ALL SELECT 'demographics', cst_id FROM silver_erp_cust
    UNION ALL SELECT 'category', id FROM silver_erp_px_cat
    UNION ALL SELECT 'customer', customer_id::TEXT FROM dim_customers
    UNION ALL SELECT 'product', product_number FROM dim_products
)
SELECT *, left_rows * (right_rows - 1) AS extra_rows
FROM (SELECT *, count(*) AS left_rows FROM lefts GROUP BY ALL)
JOIN (SELECT *, count(*) AS right_rows FROM rights GROUP BY ALL) USING (join_name, key_value)
WHERE right_rows > 1
