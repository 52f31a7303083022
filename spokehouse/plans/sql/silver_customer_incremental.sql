SELECT * FROM customer_batches
QUALIFY cst_id IS NULL OR dwh_create_date = max(dwh_create_date) OVER (PARTITION BY cst_id)
