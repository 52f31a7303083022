-- Every customer change, cleaned row by row.
SELECT
    cst_id AS raw_id,
    TRY_CAST(regexp_extract(cst_id, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT) AS cst_id,
    cst_key,
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'m': 'Married', 's': 'Single'}[lower(trim(cst_marital_status, ' '))], 'n/a')
        AS cst_marital_status,
    coalesce(MAP {'m': 'Male', 'f': 'Female'}[lower(trim(cst_gndr, ' '))], 'n/a') AS cst_gender,
    cst_create_date, cdc_lsn, extracted_at, cdc_op, landed_at
FROM customer_info
