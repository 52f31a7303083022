WITH crm AS (
    SELECT DISTINCT cst_key, cdc_lsn, extracted_at FROM customer_info
    WHERE cdc_op = 'I' AND cst_key <> ''
), erp AS (
    SELECT DISTINCT cid, cntry, cdc_lsn, extracted_at FROM location_changes WHERE cdc_op = 'I'
)
SELECT
    cst_key AS customer_number, crm.cdc_lsn AS crm_lsn, crm.extracted_at AS crm_extracted_at,
    erp.cdc_lsn AS erp_lsn, erp.extracted_at AS erp_extracted_at, cntry
FROM crm LEFT JOIN erp ON cid = cst_key AND erp.extracted_at
    BETWEEN crm.extracted_at - INTERVAL 168 HOUR AND crm.extracted_at + INTERVAL 168 HOUR
