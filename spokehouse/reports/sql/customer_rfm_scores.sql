SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT
        customer_id,
        (DATE '2025-10-01' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS frequency,
        sum(amount)::BIGINT AS monetary
    FROM customer_lines
    GROUP BY ALL
)
