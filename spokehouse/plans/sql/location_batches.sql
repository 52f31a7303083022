SELECT cid, cntry, cdc_lsn, extracted_at, run_time AS dwh_create_date
FROM location_changes
JOIN load_marks ON feed = 'erp_loc_a101' AND landed_at < landed_before AND extracted_at > mark
