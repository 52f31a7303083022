SELECT * FROM fact_orders
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN dim_products USING (product_key)
