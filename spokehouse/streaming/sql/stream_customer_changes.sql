SELECT COLUMNS('^cst_'), cdc_lsn
FROM customer_changes
WHERE cst_id IS NOT NULL
QUALIFY cdc_op <> 'D'
    AND 1 = row_number() OVER (PARTITION BY cst_id ORDER BY cdc_lsn DESC, extracted_at DESC)
