SELECT
    prd_id, cat_id, prd_key, prd_name, prd_cost, prd_line, prd_start_date,
    lead(prd_start_date) OVER (PARTITION BY source_key ORDER BY prd_id) - 1 AS prd_end_date,
    source_key
FROM (SELECT DISTINCT ON (prd_id) * FROM product_batches ORDER BY extracted_at DESC, cdc_lsn DESC)
