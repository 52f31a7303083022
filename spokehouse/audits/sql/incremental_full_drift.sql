WITH a AS (
    SELECT DISTINCT ON (cst_id) * FROM silver_customer_incremental
    ORDER BY extracted_at DESC, cdc_lsn DESC
), b AS (
    SELECT DISTINCT ON (cst_id) * FROM silver_customer_info ORDER BY extracted_at DESC, cdc_lsn DESC
)
SELECT
    cst_id,
    CASE WHEN a.cst_id IS NULL THEN 'missing' WHEN b.cst_id IS NULL THEN 'extra' ELSE 'changed' END
        AS difference,
    CASE WHEN difference = 'changed' THEN concat_ws(
        ',',
        if(a.cst_key IS DISTINCT FROM b.cst_key, 'cst_key', NULL),
        if(a.cst_firstname IS DISTINCT FROM b.cst_firstname, 'cst_firstname', NULL),
        if(a.cst_lastname IS DISTINCT FROM b.cst_lastname, 'cst_lastname', NULL),
        if(a.cst_marital_status IS DISTINCT FROM b.cst_marital_status, 'cst_marital_status', NULL),
        if(a.cst_gender IS DISTINCT FROM b.cst_gender, 'cst_gender', NULL),
        if(a.cst_create_date IS DISTINCT FROM b.cst_create_date, 'cst_create_date', NULL)
    ) END AS changed_columns
FROM a FULL JOIN b USING (cst_id)
WHERE cst_id IS NOT NULL AND changed_columns IS DISTINCT FROM ''
