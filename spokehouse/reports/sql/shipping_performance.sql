SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    coalesce(customer_country, 'n/a') AS country,
    count(*) AS line_count,
    count(waited) AS shipped_lines,
    count(waited) FILTER (ship_date > due_date) AS late_lines,
    avg(waited) AS avg_days,
    list_sort(list(waited))[(9 * count(waited) + 9) // 10]::INT AS p90_days
FROM (SELECT *, if(ship_date >= order_date, ship_date - order_date, NULL) AS waited FROM star_lines)
WHERE order_date IS NOT NULL
GROUP BY ALL
