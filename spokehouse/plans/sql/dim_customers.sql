SELECT * FROM (
    SELECT
        row_number() OVER (ORDER BY cst_id NULLS FIRST, extracted_at, cdc_lsn),
        cst_id, cst_key, cst_firstname, cst_lastname, cst_firstname || ' ' || cst_lastname,
        cst_marital_status, cst_gender,
        (SELECT cntry FROM newest_locations WHERE cid = cst_key),
        (SELECT birth_date FROM newest_demographics WHERE erp_id = cst_key),
        cst_create_date
    FROM silver_customer_info
) AS numbered (
    customer_key, customer_id, customer_number, customer_firstname, customer_lastname,
    customer_fullname, customer_marital_status, customer_gender, customer_country,
    customer_birth_date, customer_created_on
)
