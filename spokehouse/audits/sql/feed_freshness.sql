SELECT
    table_name,
    if(table_name LIKE 'erp%', 'erp', 'crm') AS source_system,
    max(cdc_lsn) AS last_lsn,
    max(extracted_at) AS last_changed_at,
    max(max(extracted_at)) OVER (PARTITION BY table_name LIKE 'erp%') AS last_synced_at,
    epoch(TIMESTAMP '2025-10-01' - last_synced_at) / 3600 AS age_hours,
    CASE WHEN last_changed_at IS NULL THEN 'missing' WHEN age_hours <= 24 THEN 'fresh'
        WHEN age_hours <= 72 THEN 'late' ELSE 'stalled' END AS freshness
FROM unnest([
    'customer_info', 'product_info', 'sales_info',
    'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2'
]) AS expected (table_name)
LEFT JOIN (SELECT * FROM feed_rows WHERE landed_at < '2025-10-01') USING (table_name)
GROUP BY table_name
