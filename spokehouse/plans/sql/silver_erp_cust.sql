SELECT
    cst_id, if(birth_date < '2025-10-01', birth_date, NULL) AS birth_date, gender,
    cdc_lsn, extracted_at, TIMESTAMP '2025-10-01' AS dwh_create_date
FROM demographic_changes
