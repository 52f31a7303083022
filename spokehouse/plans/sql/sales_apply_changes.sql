SELECT COLUMNS('^sls_'), cdc_lsn
FROM sales_info
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
QUALIFY cdc_op <> 'D' AND 1 = row_number() OVER (
    PARTITION BY sls_ord_num, sls_prd_key ORDER BY cdc_lsn DESC, extracted_at DESC
)
