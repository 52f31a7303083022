WITH stacked AS (
    SELECT 'customer_info' AS table_name, to_json(t) AS record FROM customer_info AS t
    UNION ALL SELECT 'product_info', to_json(t) FROM product_info AS t
    UNION ALL SELECT 'sales_info', to_json(t) FROM sales_info AS t
    UNION ALL SELECT 'erp_cust_az12', to_json(t) FROM erp_cust_az12 AS t
    UNION ALL SELECT 'erp_loc_a101', to_json(t) FROM erp_loc_a101 AS t
    UNION ALL SELECT 'erp_px_cat_g1v2', to_json(t) FROM erp_px_cat_g1v2 AS t
), cells AS (
    SELECT
        table_name, column_name, record,
        json_extract_string(record, column_name) AS cell,
        data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns LEFT JOIN stacked USING (table_name)
    WHERE regexp_full_match(table_name, '(customer|product|sales)_info|erp_(cust|loc|px)_.*')
        AND column_name NOT IN ('cdc_lsn', 'cdc_op', 'extracted_at', 'landed_at')
)
SELECT
    table_name, column_name,
    count(record) AS row_count,
    count(record) - count(cell) AS null_count,
    count(DISTINCT if(NOT is_text AND cell = '-0.0', '0.0', cell)) AS distinct_count,
    if(is_text, count(*) FILTER (regexp_full_match(cell, ' *')), NULL) AS blank_count,
    if(is_text, count(*) FILTER (regexp_matches(cell, '^ +[^ ]|[^ ] +$')), NULL)
        AS padded_count,
    if(is_text, max(length(cell)), NULL) AS max_length
FROM cells
GROUP BY table_name, column_name, is_text
