SELECT * FROM sales_batches
QUALIFY dwh_create_date = max(dwh_create_date) OVER (PARTITION BY sales_order_id)
