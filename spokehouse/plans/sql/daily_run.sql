WITH written (table_name, stage, row_count) AS (
    SELECT 'silver_customer_info', 'silver', count(*) FROM silver_customer_info
    UNION ALL SELECT 'silver_product_info', 'silver', count(*) FROM silver_product_info
    UNION ALL SELECT 'silver_sales_info', 'silver', count(*) FROM silver_sales_info
    UNION ALL SELECT 'silver_erp_cust', 'silver', count(*) FROM silver_erp_cust
    UNION ALL SELECT 'silver_erp_loc', 'silver', count(*) FROM silver_erp_loc
    UNION ALL SELECT 'silver_erp_px_cat', 'silver', count(*) FROM silver_erp_px_cat
    UNION ALL SELECT 'dim_customers', 'gold', count(*) FROM dim_customers
    UNION ALL SELECT 'dim_products', 'gold', count(*) FROM dim_products
    UNION ALL SELECT 'fact_orders', 'gold', count(*) FROM fact_orders
    UNION ALL
    SELECT 'dim_customers_snapshot', 'snapshot', count(DISTINCT customer_id) FROM dim_customers
)
SELECT
    table_name, stage, row_count,
    count(passed) AS checks_run,
    count(*) FILTER (NOT passed) AS checks_failed,
    if(bool_and(bool_and(passed)) OVER (), 'succeeded', 'failed') AS run_status
FROM written LEFT JOIN quality_report USING (table_name)
GROUP BY table_name, stage, row_count
