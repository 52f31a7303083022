SELECT COLUMNS('^sales_'), cdc_lsn, extracted_at, run_time AS dwh_create_date
FROM sales_changes
JOIN load_marks ON feed = 'sales_info' AND landed_at < landed_before AND extracted_at > mark
WHERE sls_ord_num IS NOT NULL
