SELECT table_name, column_name, unnest(check_names) AS check_name FROM (VALUES
    ('silver_customer_info', 'cst_id', ['not_null', 'unique']),
    ('silver_customer_info', 'cst_gender', ['accepted_values']),
    ('silver_customer_info', 'cst_marital_status', ['accepted_values']),
    ('silver_product_info', 'prd_id', ['not_null']),
    ('silver_product_info', 'prd_cost', ['not_null']),
    ('silver_sales_info', 'sales_order_id', ['not_null']),
    ('silver_sales_info', 'sales_qty', ['not_null']),
    ('silver_erp_cust', 'cst_id', ['not_null']),
    ('silver_erp_loc', 'cid', ['not_null']),
    ('silver_erp_px_cat', 'id', ['not_null', 'unique']),
    ('dim_customers', 'customer_key', ['not_null', 'unique']),
    ('dim_customers', 'customer_id', ['not_null', 'unique']),
    ('dim_customers', 'customer_fullname', ['not_null']),
    ('dim_products', 'product_key', ['not_null', 'unique']),
    ('dim_products', 'product_id', ['not_null']),
    ('fact_orders', 'order_key', ['not_null', 'unique']),
    ('fact_orders', 'order_id', ['not_null']),
    ('fact_orders', 'customer_key', ['relationships']),
    ('fact_orders', 'product_key', ['relationships'])
) AS listed (table_name, column_name, check_names)
