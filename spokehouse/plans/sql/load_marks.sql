-- Each run's high-water mark for the feeds whose newest seen row is always stored.
WITH kept AS (
    SELECT 'product_info' AS feed, extracted_at, landed_at FROM product_changes
    UNION ALL SELECT 'sales_info', extracted_at, landed_at FROM sales_info WHERE sls_ord_num NOTNULL
    UNION ALL SELECT 'erp_cust_az12', extracted_at, landed_at FROM demographic_changes
    UNION ALL SELECT 'erp_loc_a101', extracted_at, landed_at FROM location_changes
    UNION ALL SELECT 'erp_px_cat_g1v2', extracted_at, landed_at
    FROM erp_px_cat_g1v2 WHERE id NOTNULL
)
SELECT
    feed, this.run_time, this.landed_before,
    greatest(max(extracted_at) FILTER (landed_at < earlier.landed_before), '1900-01-01') AS mark
FROM runs AS this
LEFT JOIN runs AS earlier ON earlier.run_no = this.run_no - 1
JOIN kept ON landed_at < this.landed_before
GROUP BY ALL
