SELECT
    prd_id, cat_id, prd_key, prd_name, prd_cost, prd_line, prd_start_date,
    lead(prd_start_date) OVER successors - 1 AS prd_end_date,
    cdc_lsn, extracted_at, TIMESTAMP '2025-10-01' AS dwh_create_date
FROM product_changes
WINDOW successors AS (PARTITION BY source_key ORDER BY prd_id, extracted_at, cdc_lsn)
