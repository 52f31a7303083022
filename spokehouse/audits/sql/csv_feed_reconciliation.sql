WITH both_sides AS (
    SELECT table_name, key_value, false AS exported FROM feed_rows
    QUALIFY extracted_at = min(extracted_at) OVER (PARTITION BY table_name)
    UNION ALL
    SELECT table_name, record[MAP {
        'customer_info': 'cst_id', 'product_info': 'prd_id', 'sales_info': 'sls_ord_num',
        'erp_cust_az12': 'cid', 'erp_loc_a101': 'cid', 'erp_px_cat_g1v2': 'id'
    }[table_name]], true
    FROM csv_records
    WHERE surplus_fields <= 0
)
SELECT
    table_name, key_value,
    count(*) FILTER (exported) AS csv_rows, count(*) FILTER (NOT exported) AS feed_rows
FROM both_sides
WHERE key_value <> ''
GROUP BY ALL
HAVING csv_rows <> feed_rows
