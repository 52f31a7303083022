SELECT
    *,
    row_number() OVER along AS order_seq,
    (order_date - lag(order_date) OVER along)::INT AS days_since_previous,
    sum(order_value) OVER along::BIGINT AS running_revenue
FROM (
    SELECT customer_id, order_id, min(order_date) AS order_date, sum(amount)::BIGINT AS order_value
    FROM customer_lines
    GROUP BY ALL
)
WINDOW along AS (PARTITION BY customer_id ORDER BY order_date, order_id)
