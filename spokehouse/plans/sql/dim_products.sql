SELECT * FROM (
    SELECT
        row_number() OVER (ORDER BY prd_start_date NULLS FIRST, prd_id, extracted_at, cdc_lsn),
        prd_id, prd_name, prd_key, prd_cost, prd_line, cat_id, cat, subcat, maintenance,
        prd_start_date
    FROM silver_product_info LEFT JOIN newest_categories ON id = cat_id
    WHERE prd_end_date IS NULL
) AS numbered (
    product_key, product_id, product_name, product_number, product_cost, product_line, category_id,
    product_category_name, product_subcategory_name, product_maintenance, product_start_date
)
