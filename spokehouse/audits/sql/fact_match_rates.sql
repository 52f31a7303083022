SELECT
    coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month,
    count(*) AS row_count,
    count(*) - count(customer_key) AS no_customer_rows,
    count(*) - count(product_key) AS no_product_rows,
    avg((customer_key IS NULL OR product_key IS NULL)::INT) AS unmatched_ratio,
    coalesce(sum(total_amount) FILTER (customer_key IS NULL OR product_key IS NULL), 0)::BIGINT
        AS unmatched_revenue
FROM fact_orders
GROUP BY ALL
