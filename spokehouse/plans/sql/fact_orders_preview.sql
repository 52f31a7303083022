SELECT * FROM fact_orders WHERE order_date IS NOT NULL ORDER BY order_key LIMIT 5
