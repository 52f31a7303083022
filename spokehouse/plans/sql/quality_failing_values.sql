WITH stacked AS (
    SELECT 'silver_customer_info' AS table_name, to_json(t) AS record FROM silver_customer_info AS t
    UNION ALL SELECT 'silver_product_info', to_json(t) FROM silver_product_info AS t
    UNION ALL SELECT 'silver_sales_info', to_json(t) FROM silver_sales_info AS t
    UNION ALL SELECT 'silver_erp_cust', to_json(t) FROM silver_erp_cust AS t
    UNION ALL SELECT 'silver_erp_loc', to_json(t) FROM silver_erp_loc AS t
    UNION ALL SELECT 'silver_erp_px_cat', to_json(t) FROM silver_erp_px_cat AS t
    UNION ALL SELECT 'dim_customers', to_json(t) FROM dim_customers AS t
    UNION ALL SELECT 'dim_products', to_json(t) FROM dim_products AS t
    UNION ALL SELECT 'fact_orders', to_json(t) FROM fact_orders AS t
), counted AS (
    SELECT
        table_name, column_name, check_name,
        json_extract_string(record, column_name) AS failing_value, count(*) AS row_count
    FROM stacked JOIN declared_checks USING (table_name)
    GROUP BY ALL
), allowed AS (
    SELECT 'cst_gender' AS column_name, unnest(['Male', 'Female', 'n/a']) AS failing_value
    UNION SELECT 'cst_marital_status', unnest(['Married', 'Single', 'n/a'])
    UNION SELECT 'customer_key', customer_key::TEXT FROM dim_customers
    UNION SELECT 'product_key', product_key::TEXT FROM dim_products
)
SELECT counted.* FROM counted LEFT JOIN allowed USING (column_name, failing_value)
WHERE CASE check_name
    WHEN 'not_null' THEN counted.failing_value IS NULL
    WHEN 'unique' THEN counted.failing_value IS NOT NULL AND row_count > 1
    ELSE counted.failing_value IS NOT NULL AND allowed.failing_value IS NULL
END
