SELECT * FROM category_batches
QUALIFY dwh_create_date = max(dwh_create_date) OVER (PARTITION BY id)
