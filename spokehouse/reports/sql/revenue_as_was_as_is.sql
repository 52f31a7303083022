WITH located AS (
    SELECT
        year(sales_order_date)::INT AS order_year,
        coalesce(sales_amount, 0) AS amount,
        coalesce(former.customer_country, 'n/a') AS former_country,
        coalesce(present.customer_country, 'n/a') AS present_country
    FROM current_order_lines
    LEFT JOIN customer_history_backfill AS former
        ON former.customer_id = sales_cst_id AND former.valid_from <= sales_order_date
        AND coalesce(former.valid_to, 'infinity') > sales_order_date
    LEFT JOIN customer_history_backfill AS present
        ON present.customer_id = sales_cst_id AND present.valid_to IS NULL
    WHERE sales_order_date IS NOT NULL
), bookings (order_year, country, as_was, as_is) AS (
    SELECT order_year, former_country, amount, 0 FROM located
    UNION ALL SELECT order_year, present_country, 0, amount FROM located
)
SELECT
    order_year, country,
    sum(as_was)::BIGINT AS revenue_as_was,
    sum(as_is)::BIGINT AS revenue_as_is
FROM bookings
GROUP BY ALL
