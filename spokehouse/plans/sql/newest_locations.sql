SELECT DISTINCT ON (cid) cid, cntry FROM silver_erp_loc ORDER BY extracted_at DESC, cdc_lsn DESC
