-- Rebuilds each customer from scratch on every day on which anything about them was extracted.
WITH changes AS (
    SELECT * FROM customer_changes WHERE cst_id IS NOT NULL AND extracted_at > '1900-01-01'
), days AS (
    SELECT cst_id, extracted_at::DATE AS on_day FROM changes
    UNION
    SELECT cst_id, erp.extracted_at::DATE FROM changes JOIN location_changes AS erp ON cid = cst_key
), per_spelling AS (
    SELECT DISTINCT ON (raw_id, on_day) * FROM days JOIN changes USING (cst_id)
    WHERE extracted_at::DATE <= on_day
    ORDER BY cst_create_date DESC NULLS LAST, extracted_at DESC, cdc_lsn DESC
), per_id AS (
    SELECT DISTINCT ON (cst_id, on_day) cst_id, on_day, cst_key, cst_marital_status, cst_gender
    FROM per_spelling
    ORDER BY extracted_at DESC, cdc_lsn DESC
), states AS (
    SELECT DISTINCT ON (cst_id, on_day) cst_id, on_day,
        [cst_marital_status, cst_gender, cntry] AS state
    FROM per_id LEFT JOIN location_changes ON cid = cst_key AND extracted_at::DATE <= on_day
    ORDER BY extracted_at DESC, cdc_lsn DESC
), turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY on_day)
)
SELECT
    cst_id AS customer_id, state[1] AS customer_marital_status, state[2] AS customer_gender,
    state[3] AS customer_country, on_day AS valid_from,
    lead(on_day) OVER (PARTITION BY cst_id ORDER BY on_day) AS valid_to
FROM turns
