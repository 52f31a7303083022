SELECT
    sales_order_id AS order_id, cdc_lsn, sales_order_date AS order_date,
    sales_amount AS total_amount,
    customer_key, customer_country, product_key, product_category_name
FROM sales_changes
LEFT JOIN dim_customers ON customer_id = sales_cst_id
LEFT JOIN dim_products ON product_number = sales_prd_key
WHERE cdc_op = 'I' AND sls_ord_num IS NOT NULL AND extracted_at > '1900-01-01'
