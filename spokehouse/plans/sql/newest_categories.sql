SELECT DISTINCT ON (id) id, cat, subcat, maintenance
FROM silver_erp_px_cat
ORDER BY extracted_at DESC, cdc_lsn DESC
