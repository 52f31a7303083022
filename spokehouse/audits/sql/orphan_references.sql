SELECT 'customer' AS relationship, sales_cst_id::TEXT AS missing_key, count(*) AS child_rows
FROM current_order_lines ANTI JOIN silver_customer_info ON cst_id = sales_cst_id
WHERE sales_cst_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'product', sales_prd_key, count(*)
FROM current_order_lines ANTI JOIN dim_products ON product_number = sales_prd_key
WHERE sales_prd_key IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'category', category_id, count(*)
FROM dim_products ANTI JOIN silver_erp_px_cat ON id = category_id
WHERE category_id IS NOT NULL GROUP BY ALL
