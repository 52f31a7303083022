SELECT
    date_trunc('quarter', order_date)::DATE AS order_quarter,
    coalesce(cat, 'n/a') AS category,
    coalesce(subcat, 'n/a') AS subcategory,
    sum(total_amount)::BIGINT AS revenue,
    sum(order_qty * unit_cost)::BIGINT AS total_cost,
    sum(margin)::BIGINT AS margin,
    sum(margin) / nullif(sum(total_amount), 0) AS margin_rate,
    count(*) FILTER (margin < 0) AS loss_lines
FROM orders_cost_at_order_date LEFT JOIN newest_categories ON id = category_id
WHERE margin IS NOT NULL
GROUP BY ALL
