SELECT
    window_start,
    count(*) AS row_count,
    count(*) FILTER (
        sls_ord_num IS NULL OR sls_quantity IS NULL OR sales_cst_id IS NULL
        OR sales_order_date IS NULL
    ) AS bad_rows,
    bad_rows / row_count AS bad_ratio,
    bad_rows * 100 > row_count AS alert
FROM (SELECT *, extracted_at::DATE - unnest(range(7))::INT AS window_start FROM sales_changes)
GROUP BY window_start
