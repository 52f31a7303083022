-- The row that each silver table really holds for a key, against the key's last logged change.
WITH held (table_name, key_value, cdc_lsn, extracted_at) AS (
    SELECT 'customer_info', raw.cst_id, cdc_lsn, extracted_at
    FROM silver_customer_info JOIN customer_info raw USING (cdc_lsn, extracted_at)
    UNION ALL SELECT 'product_info', prd_id::TEXT, cdc_lsn, extracted_at FROM silver_product_info
    UNION ALL SELECT 'erp_cust_az12', cst_id, cdc_lsn, extracted_at FROM silver_erp_cust
    UNION ALL SELECT 'erp_loc_a101', cid, cdc_lsn, extracted_at FROM silver_erp_loc
    UNION ALL SELECT 'erp_px_cat_g1v2', id, cdc_lsn, extracted_at FROM silver_erp_px_cat
), winners AS (
    SELECT DISTINCT ON (table_name, key_value) table_name, key_value, cdc_lsn AS silver_lsn
    FROM held ORDER BY extracted_at DESC, cdc_lsn DESC
), logged AS (
    SELECT DISTINCT ON (table_name, cleaned) table_name, cdc_lsn AS last_lsn, cdc_op,
        CASE table_name
            WHEN 'erp_cust_az12' THEN regexp_replace(key_value, '^NAS', '')
            WHEN 'erp_loc_a101' THEN replace(key_value, '-', '')
            ELSE key_value
        END AS cleaned,
        first(cdc_lsn) OVER (
            PARTITION BY table_name, cleaned ORDER BY extracted_at DESC, cdc_lsn DESC
        ) AS synced_lsn
    FROM feed_rows ORDER BY cdc_lsn DESC, extracted_at DESC
)
SELECT winners.*, last_lsn,
    CASE WHEN cdc_op = 'D' THEN 'deleted' WHEN silver_lsn = synced_lsn THEN 'replayed'
        ELSE 'outranked' END AS finding
FROM winners JOIN logged ON winners.table_name = logged.table_name AND key_value = cleaned
WHERE cdc_op = 'D' OR silver_lsn <> last_lsn
