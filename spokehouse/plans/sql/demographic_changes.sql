-- Every demographics change that silver keeps, cleaned except for future birth dates.
SELECT
    regexp_replace(cid, '^NAS', '') AS cst_id,
    TRY_CAST(regexp_extract(bdate, '^\d{4}-\d\d-\d\d$') AS DATE) AS birth_date,
    coalesce(
        MAP {'f': 'Female', 'female': 'Female', 'm': 'Male', 'male': 'Male'}[lower(trim(gen, ' '))],
        'n/a'
    ) AS gender,
    cdc_lsn, extracted_at, landed_at
FROM erp_cust_az12
WHERE cid IS NOT NULL AND extracted_at > '1900-01-01'
