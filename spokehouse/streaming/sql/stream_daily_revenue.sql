SELECT
    sales_order_date AS order_date,
    count(DISTINCT sales_order_id) AS order_count,
    count(*) AS line_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS revenue
FROM current_order_lines
WHERE sales_order_date IS NOT NULL
GROUP BY ALL
