SELECT
    sales_order_id AS order_id, sales_prd_key AS product_number, cdc_lsn,
    sales_unit_price AS unit_price,
    median(sales_unit_price) OVER product AS median_price
FROM current_order_lines
WHERE sales_prd_key IS NOT NULL AND sales_unit_price > 0
WINDOW product AS (PARTITION BY sales_prd_key)
QUALIFY count(*) OVER product >= 5
    AND (unit_price > 3 * median_price OR 3 * unit_price < median_price)
