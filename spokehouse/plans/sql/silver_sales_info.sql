SELECT COLUMNS('^sales_'), cdc_lsn, extracted_at, TIMESTAMP '2025-10-01' AS dwh_create_date
FROM sales_changes
WHERE sls_ord_num IS NOT NULL AND extracted_at > '1900-01-01'
