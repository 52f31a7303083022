SELECT
    sales_order_id AS order_id, sales_prd_key AS product_number, sales_cst_id AS customer_id,
    sales_order_date AS order_date, sales_amount AS total_amount,
    customer_country, customer_marital_status, customer_gender, valid_from
FROM current_order_lines
LEFT JOIN dim_customers_snapshot AS history
    ON history.customer_id = sales_cst_id
    AND valid_from <= sales_order_date AND coalesce(valid_to, 'infinity') > sales_order_date
