WITH layers (layer, order_id, order_date, amount) AS (
    SELECT 'bronze', sls_ord_num, sales_order_date, s FROM sales_changes
    UNION ALL SELECT 'silver', sales_order_id, sales_order_date, sales_amount FROM silver_sales_info
    UNION ALL SELECT 'current', sales_order_id, sales_order_date, sales_amount
    FROM current_order_lines
    UNION ALL SELECT 'fact', order_id, order_date, total_amount FROM fact_orders
    UNION ALL
    SELECT
        'replica', sls_ord_num,
        try_strptime(regexp_extract(sls_order_dt::TEXT, '^\d{8}$'), '%Y%m%d')::DATE,
        TRY_CAST(trunc(sls_sales) AS BIGINT)
    FROM sales_apply_changes
)
SELECT
    layer,
    coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month,
    count(*) AS row_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(amount), 0)::BIGINT AS revenue
FROM layers
GROUP BY ALL
