WITH first_seen AS (
    SELECT DISTINCT ON (cdc_lsn, extracted_at) *
    FROM sales_info JOIN load_marks ON feed = 'sales_info' AND landed_at < landed_before
    WHERE sls_ord_num IS NOT NULL
    ORDER BY run_time
)
SELECT
    sls_ord_num, cdc_lsn, cdc_op, extracted_at, landed_at, run_time, mark AS high_water_mark,
    sls_ord_num IN (SELECT sales_order_id FROM silver_sales_incremental) AS order_loaded
FROM first_seen
WHERE extracted_at <= mark
