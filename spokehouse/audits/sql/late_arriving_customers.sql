SELECT
    cst_id AS customer_id, customer_landed_at,
    min(landed_at) AS first_order_landed_at,
    count(DISTINCT sls_ord_num) AS early_orders,
    (customer_landed_at::DATE - min(landed_at)::DATE)::INT AS wait_days
FROM sales_changes
JOIN (SELECT cst_id, min(landed_at) AS customer_landed_at FROM customer_changes GROUP BY ALL)
    ON cst_id = sales_cst_id
WHERE sls_ord_num IS NOT NULL AND landed_at::DATE < customer_landed_at::DATE
GROUP BY cst_id, customer_landed_at
