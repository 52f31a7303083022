SELECT
    cst_id, if(birth_date < run_time, birth_date, NULL) AS birth_date, gender,
    cdc_lsn, extracted_at, run_time AS dwh_create_date
FROM demographic_changes
JOIN load_marks ON feed = 'erp_cust_az12' AND landed_at < landed_before AND extracted_at > mark
