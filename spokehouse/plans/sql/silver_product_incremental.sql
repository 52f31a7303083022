SELECT * EXCLUDE (source_key) FROM product_batches
QUALIFY dwh_create_date = max(dwh_create_date) OVER (PARTITION BY prd_id)
