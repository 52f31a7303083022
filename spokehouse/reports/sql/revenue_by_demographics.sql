WITH aged AS (
    SELECT *, floor(
        (strftime(order_date, '%Y%m%d')::INT - strftime(customer_birth_date, '%Y%m%d')::INT) / 10000
    ) AS years
    FROM star_lines
    WHERE customer_key IS NOT NULL AND product_key IS NOT NULL
), grouped AS (
    SELECT
        product_line,
        CASE
            WHEN years IS NULL OR years < 0 THEN 'n/a'
            WHEN years < 30 THEN 'under 30'
            WHEN years < 45 THEN '30-44'
            WHEN years < 60 THEN '45-59'
            ELSE '60+'
        END AS age_band,
        customer_gender, customer_marital_status,
        count(DISTINCT customer_key) AS customer_count,
        coalesce(sum(total_amount), 0)::BIGINT AS revenue
    FROM aged
    GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY product_line), 0) AS revenue_share
FROM grouped
