WITH favourites AS (
    SELECT DISTINCT ON (customer_key) customer_key, product_category_name AS favourite
    FROM star_lines
    WHERE product_category_name IS NOT NULL
    GROUP BY customer_key, product_category_name
    ORDER BY count(*) DESC, product_category_name
)
SELECT
    customer_key, customer_id, customer_fullname, customer_country,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT product_key) AS product_count,
    coalesce(sum(total_amount), 0)::BIGINT AS revenue,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    revenue / nullif(order_count, 0) AS avg_order_value,
    min(favourite) AS favourite_category
FROM dim_customers
LEFT JOIN fact_orders USING (customer_key)
LEFT JOIN favourites USING (customer_key)
GROUP BY customer_key, customer_id, customer_fullname, customer_country
