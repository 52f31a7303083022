SELECT DISTINCT ON (line_no)
    sales_order_id AS order_id, sales_prd_key AS product_number, sales_order_date AS order_date,
    sales_qty AS order_qty, sales_amount AS total_amount,
    prd_id AS product_id, cat_id AS category_id, prd_cost AS unit_cost,
    TRY(sales_amount - sales_qty * prd_cost) AS margin
FROM (SELECT *, row_number() OVER () AS line_no FROM current_order_lines)
LEFT JOIN silver_product_info AS version
    ON prd_key = sales_prd_key AND prd_start_date <= sales_order_date
ORDER BY prd_start_date DESC, prd_id DESC, version.extracted_at DESC, version.cdc_lsn DESC
