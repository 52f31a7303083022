SELECT
    date_trunc('month', sales_order_date)::DATE AS order_month,
    sales_prd_key AS product_number,
    count(*) AS line_count,
    coalesce(sum(sales_qty), 0)::BIGINT AS quantity,
    coalesce(sum(sales_amount), 0)::BIGINT AS revenue
FROM current_order_lines
WHERE sales_order_date IS NOT NULL AND sales_prd_key IS NOT NULL
GROUP BY ALL
