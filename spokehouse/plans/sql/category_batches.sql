SELECT id, cat, subcat, maintenance, cdc_lsn, extracted_at, run_time AS dwh_create_date
FROM erp_px_cat_g1v2
JOIN load_marks ON feed = 'erp_px_cat_g1v2' AND landed_at < landed_before AND extracted_at > mark
WHERE id IS NOT NULL
