SELECT DISTINCT * EXCLUDE (extracted_at, landed_at) FROM sales_info
