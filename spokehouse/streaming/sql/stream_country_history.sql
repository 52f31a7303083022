WITH changes AS (
    SELECT DISTINCT ON (cid, cdc_lsn) *, if(cdc_op = 'D', NULL, cntry) AS state
    FROM location_changes
    ORDER BY extracted_at
), turns AS (
    SELECT * FROM changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cid ORDER BY cdc_lsn)
)
SELECT
    cid, cntry, cdc_lsn AS from_lsn, lead(cdc_lsn) OVER along AS to_lsn,
    extracted_at AS valid_from, lead(extracted_at) OVER along AS valid_to
FROM turns
WINDOW along AS (PARTITION BY cid ORDER BY cdc_lsn)
QUALIFY state IS NOT NULL
