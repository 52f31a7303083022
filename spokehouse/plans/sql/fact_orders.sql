SELECT * FROM (
    SELECT
        row_number() OVER (
            ORDER BY sales_order_date NULLS FIRST, sales_order_id, cdc_lsn,
                customer_key NULLS FIRST, product_key NULLS FIRST
        ),
        sales_order_id, customer_key, product_key, sales_order_date, sales_ship_date,
        sales_due_date, sales_amount, sales_qty, sales_unit_price
    FROM current_order_lines
    LEFT JOIN dim_customers ON customer_id = sales_cst_id
    LEFT JOIN dim_products ON product_number = sales_prd_key
) AS numbered (
    order_key, order_id, customer_key, product_key, order_date, ship_date, due_date, total_amount,
    order_qty, product_unit_price
)
