SELECT * EXCLUDE (cdc_op, landed_at), TIMESTAMP '2025-10-01' AS dwh_create_date
FROM erp_px_cat_g1v2
WHERE id IS NOT NULL AND extracted_at > '1900-01-01'
