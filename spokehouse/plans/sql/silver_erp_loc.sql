SELECT cid, cntry, cdc_lsn, extracted_at, TIMESTAMP '2025-10-01' AS dwh_create_date
FROM location_changes
