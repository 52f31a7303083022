SELECT DISTINCT sales_order_id AS basket, sales_prd_key AS item
FROM current_order_lines
WHERE sales_order_id <> '' AND sales_prd_key <> ''
