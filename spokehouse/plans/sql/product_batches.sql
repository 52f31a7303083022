SELECT
    prd_id, cat_id, prd_key, prd_name, prd_cost, prd_line, prd_start_date,
    lead(prd_start_date) OVER successors - 1 AS prd_end_date,
    cdc_lsn, extracted_at, run_time AS dwh_create_date, source_key
FROM product_changes
JOIN load_marks ON feed = 'product_info' AND landed_at < landed_before AND extracted_at > mark
WINDOW successors AS (PARTITION BY run_time, source_key ORDER BY prd_id, extracted_at, cdc_lsn)
