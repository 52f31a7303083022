WITH sold AS (
    SELECT
        product_key, product_number, product_category_name,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_key) AS customer_count,
        coalesce(sum(total_amount), 0)::BIGINT AS revenue
    FROM dim_products LEFT JOIN fact_orders USING (product_key)
    GROUP BY ALL
), ranked AS (
    SELECT
        *,
        if(revenue > 0, sum(revenue) OVER (ORDER BY revenue DESC, product_key), NULL) AS up_to,
        sum(greatest(revenue, 0)) OVER () AS whole
    FROM sold
)
SELECT * EXCLUDE (up_to, whole), up_to / whole AS cumulative_share, CASE
    WHEN (up_to - revenue) * 100 < whole * 80 THEN 'A'
    WHEN (up_to - revenue) * 100 < whole * 95 THEN 'B'
    ELSE 'C'
END AS abc_class
FROM ranked
