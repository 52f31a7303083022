-- Every product change that silver keeps, cleaned row by row.
SELECT
    prd_id,
    translate(prd_key[:5], '-', '_') AS cat_id,
    prd_key[7:] AS prd_key,
    prd_nm AS prd_name,
    ifnull(TRY_CAST(trunc(prd_cost) AS BIGINT), 0) AS prd_cost,
    coalesce(
        MAP {'m': 'Mountain', 'r': 'Road', 't': 'Touring', 's': 'Other Sales'}
            [lower(trim(prd_line, ' '))],
        'n/a'
    ) AS prd_line,
    TRY_CAST(regexp_extract(prd_start_dt, '^\d{4}-\d\d-\d\d$') AS DATE) AS prd_start_date,
    product_info.prd_key AS source_key,
    cdc_lsn, extracted_at, landed_at
FROM product_info
WHERE prd_id IS NOT NULL AND extracted_at > '1900-01-01'
