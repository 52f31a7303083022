WITH stays AS (
    SELECT * FROM silver_erp_loc
    WHERE cntry <> 'n/a'
    QUALIFY cntry IS DISTINCT FROM lag(cntry) OVER (PARTITION BY cid ORDER BY extracted_at, cdc_lsn)
), moves AS (
    SELECT
        cid, cntry AS from_country, lead(cntry) OVER along AS to_country,
        lead(extracted_at::DATE) OVER along - extracted_at::DATE AS stayed
    FROM stays
    WINDOW along AS (PARTITION BY cid ORDER BY extracted_at, cdc_lsn)
)
SELECT
    from_country, to_country,
    count(*) AS move_count, count(DISTINCT cid) AS customer_count,
    avg(stayed) AS avg_days_before_move
FROM moves
WHERE to_country IS NOT NULL
GROUP BY ALL
