WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS report_date
    FROM customer_lines
)
SELECT
    report_date,
    count(DISTINCT customer_id) FILTER (order_date = report_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (order_date >= report_date - 29) AS active_30d,
    count(DISTINCT customer_id) AS active_90d
FROM calendar LEFT JOIN customer_lines ON order_date BETWEEN report_date - 89 AND report_date
GROUP BY report_date
