WITH sold AS (
    SELECT
        year(order_date)::INT AS order_year,
        coalesce(product_category_name, 'n/a') AS category,
        product_key, product_number, product_name,
        coalesce(sum(order_qty), 0)::BIGINT AS quantity,
        coalesce(sum(total_amount), 0)::BIGINT AS revenue
    FROM star_lines
    WHERE order_date IS NOT NULL AND product_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_year, category,
    row_number() OVER (PARTITION BY order_year, category ORDER BY revenue DESC, product_key)::INT
        AS sales_rank,
    product_key, product_number, product_name, quantity, revenue
FROM sold
QUALIFY sales_rank <= 5
