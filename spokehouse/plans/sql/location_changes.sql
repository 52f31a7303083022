-- Every location change that silver keeps, cleaned row by row.
SELECT
    translate(cid, '-', '') AS cid,
    coalesce(
        MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[trim(cntry, ' ')],
        nullif(trim(cntry, ' '), ''),
        'n/a'
    ) AS cntry,
    cdc_lsn, extracted_at, cdc_op, landed_at
FROM erp_loc_a101
WHERE cid IS NOT NULL AND extracted_at > '1900-01-01'
