SELECT
    grouping(order_year, country, category)::INT AS grouping_level, order_year, country, category,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_key) AS customer_count,
    coalesce(sum(order_qty), 0)::BIGINT AS quantity,
    coalesce(sum(total_amount), 0)::BIGINT AS revenue
FROM (
    SELECT
        *, year(order_date)::INT AS order_year,
        customer_country AS country, product_category_name AS category
    FROM star_lines
)
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
