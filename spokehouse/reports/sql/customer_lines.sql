SELECT
    sales_cst_id AS customer_id, sales_order_id AS order_id, sales_order_date AS order_date,
    sales_prd_key AS product_number, coalesce(sales_amount, 0) AS amount
FROM current_order_lines
WHERE sales_cst_id IS NOT NULL AND sales_order_date IS NOT NULL
