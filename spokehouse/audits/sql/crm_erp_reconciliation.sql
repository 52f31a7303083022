WITH crm AS (
    SELECT DISTINCT ON (cst_key) cst_key, cst_gender FROM silver_customer_info
    WHERE cst_key IS NOT NULL
    ORDER BY extracted_at DESC, cdc_lsn DESC
)
SELECT
    coalesce(cst_key, erp_id, cid) AS customer_number,
    cst_key IS NOT NULL AS in_crm,
    erp_id IS NOT NULL AS in_demographics,
    cid IS NOT NULL AS in_location,
    cst_gender AS crm_gender,
    gender AS erp_gender,
    list_has_all([cst_gender, gender], ['Male', 'Female']) AS gender_conflict
FROM crm
FULL JOIN newest_demographics ON erp_id = cst_key
FULL JOIN newest_locations ON cid = coalesce(cst_key, erp_id)
WHERE gender_conflict OR NOT in_crm OR NOT in_demographics OR NOT in_location
