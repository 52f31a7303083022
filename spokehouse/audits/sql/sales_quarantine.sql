SELECT sales_order_id, sales_prd_key, cdc_lsn, extracted_at, concat_ws(
    ',',
    if(sales_cst_id IS NULL, 'no_customer', NULL),
    if(coalesce(sales_prd_key, '') = '', 'no_product', NULL),
    if(sales_order_date IS NULL, 'no_order_date', NULL),
    if(sales_qty IS NULL, 'no_quantity', NULL),
    if(sales_amount IS NULL, 'no_amount', NULL),
    if(sales_ship_date < sales_order_date, 'shipped_before_order', NULL)
) AS reasons
FROM silver_sales_info
WHERE reasons <> ''
