WITH newest AS (
    SELECT DISTINCT ON (prd_id)
        prd_id, prd_key,
        TRY_CAST(regexp_extract(prd_start_dt, '^\d{4}-\d\d-\d\d$') AS DATE) AS start_date,
        TRY_CAST(regexp_extract(prd_end_dt, '^\d{4}-\d\d-\d\d$') AS DATE) AS end_date
    FROM product_info
    ORDER BY extracted_at DESC, cdc_lsn DESC
), followed AS (
    SELECT *, lead(start_date) OVER (PARTITION BY prd_key ORDER BY prd_id) AS next_start
    FROM newest
    WHERE prd_id IS NOT NULL AND prd_key IS NOT NULL
)
SELECT *, CASE
    WHEN start_date IS NULL THEN 'no_start'
    WHEN end_date < start_date THEN 'inverted'
    WHEN next_start <= start_date THEN 'out_of_order'
    WHEN next_start IS NOT NULL AND (end_date IS NULL OR end_date >= next_start) THEN 'overlap'
    WHEN next_start > end_date + 1 THEN 'gap'
END AS finding
FROM followed
WHERE finding IS NOT NULL
