WITH coded (table_name, column_name, raw_value, accepted, extracted_at) AS (
    SELECT 'customer_info', 'cst_marital_status', cst_marital_status, ['M', 'S'], extracted_at
    FROM customer_info
    UNION ALL
    SELECT 'customer_info', 'cst_gndr', cst_gndr, ['M', 'F'], extracted_at FROM customer_info
    UNION ALL
    SELECT 'product_info', 'prd_line', prd_line, ['M', 'R', 'T', 'S'], extracted_at
    FROM product_info
    UNION ALL
    SELECT 'erp_cust_az12', 'gen', gen, ['F', 'FEMALE', 'M', 'MALE'], extracted_at
    FROM erp_cust_az12
)
SELECT
    table_name, column_name, raw_value,
    count(*) AS row_count, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM coded
WHERE trim(raw_value, ' ') <> '' AND NOT list_contains(accepted, upper(trim(raw_value, ' ')))
GROUP BY ALL
