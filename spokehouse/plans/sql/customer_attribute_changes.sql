SELECT * FROM (
    SELECT
        sha256(later.customer_id || '|' || later.valid_from) AS version_id,
        later.customer_id,
        later.valid_from AS changed_at,
        unnest(['customer_marital_status', 'customer_gender', 'customer_country']) AS attribute,
        unnest([earlier.customer_marital_status, earlier.customer_gender, earlier.customer_country])
            AS old_value,
        unnest([later.customer_marital_status, later.customer_gender, later.customer_country])
            AS new_value
    FROM dim_customers_snapshot AS later
    JOIN dim_customers_snapshot AS earlier
        ON earlier.customer_id = later.customer_id AND earlier.valid_to = later.valid_from
)
WHERE old_value IS DISTINCT FROM new_value
