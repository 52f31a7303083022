SELECT * EXCLUDE (raw_id, cdc_op, landed_at), TIMESTAMP '2025-10-01' AS dwh_create_date
FROM customer_changes
WHERE raw_id <> '' AND extracted_at > '1900-01-01'
QUALIFY 1 = row_number() OVER (
    PARTITION BY raw_id ORDER BY cst_create_date DESC NULLS LAST, extracted_at DESC, cdc_lsn DESC
)
