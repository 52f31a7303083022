SELECT DISTINCT ON (cst_id) cst_id AS erp_id, birth_date, gender
FROM silver_erp_cust
ORDER BY extracted_at DESC, cdc_lsn DESC
