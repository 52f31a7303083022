SELECT * EXCLUDE (dwh_create_date) FROM silver_sales_info
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY sales_order_id)
