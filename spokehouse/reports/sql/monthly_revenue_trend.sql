WITH dated AS (
    SELECT *, date_trunc('month', sales_order_date)::DATE AS order_month FROM current_order_lines
), calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
        AS order_month
    FROM dated
), monthly AS (
    SELECT
        order_month,
        count(DISTINCT sales_order_id) AS order_count,
        coalesce(sum(sales_amount), 0)::BIGINT AS revenue
    FROM calendar LEFT JOIN dated USING (order_month)
    GROUP BY ALL
)
SELECT
    *,
    sum(revenue) OVER (PARTITION BY year(order_month) ORDER BY order_month)::BIGINT AS revenue_ytd,
    (revenue - lag(revenue) OVER along) / nullif(lag(revenue) OVER along, 0) AS growth_month,
    (revenue - lag(revenue, 12) OVER along) / nullif(lag(revenue, 12) OVER along, 0) AS growth_year
FROM monthly
WINDOW along AS (ORDER BY order_month)
