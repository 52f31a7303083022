WITH erased_ids AS (
    SELECT cst_id AS id FROM customer_changes WHERE cst_id IS NOT NULL
    GROUP BY cst_id HAVING last(cdc_op ORDER BY cdc_lsn, extracted_at) = 'D'
), erased_numbers AS (
    SELECT cst_key AS number FROM customer_changes WHERE cst_id IS NOT NULL AND cst_key <> ''
    GROUP BY cst_key HAVING bool_and(cst_id IN (SELECT id FROM erased_ids))
), stored (table_name, id, number, stays) AS (
    SELECT 'customer_info', cst_id, cst_key, false FROM customer_changes
    UNION ALL SELECT 'silver_customer_info', cst_id, cst_key, false FROM silver_customer_info
    UNION ALL SELECT 'dim_customers', customer_id, customer_number, false FROM dim_customers
    UNION ALL
    SELECT DISTINCT 'dim_customers_snapshot', customer_id, NULL, false
    FROM dim_customers WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'erp_cust_az12', NULL, regexp_replace(cid, '^NAS', ''), false FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', NULL, replace(cid, '-', ''), false FROM erp_loc_a101
    UNION ALL SELECT 'silver_erp_cust', NULL, cst_id, false FROM silver_erp_cust
    UNION ALL SELECT 'silver_erp_loc', NULL, cid, false FROM silver_erp_loc
    UNION ALL SELECT 'sales_info', sales_cst_id, NULL, true FROM sales_changes
    UNION ALL SELECT 'silver_sales_info', sales_cst_id, NULL, true FROM silver_sales_info
    UNION ALL
    SELECT 'fact_orders', customer_id, NULL, true
    FROM fact_orders LEFT JOIN dim_customers USING (customer_key)
), marked AS (
    SELECT *, coalesce(
        id IN (SELECT id FROM erased_ids) OR number IN (SELECT number FROM erased_numbers), false
    ) AS hit
    FROM stored
)
SELECT
    table_name,
    count(*) FILTER (hit AND NOT stays) AS rows_removed,
    count(*) FILTER (hit AND stays) AS rows_unlinked,
    count(*) FILTER (stays OR NOT hit) AS row_count
FROM unnest([
    'customer_info', 'silver_customer_info', 'dim_customers', 'dim_customers_snapshot',
    'erp_cust_az12', 'erp_loc_a101', 'silver_erp_cust', 'silver_erp_loc',
    'sales_info', 'silver_sales_info', 'fact_orders'
]) AS listed (table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
