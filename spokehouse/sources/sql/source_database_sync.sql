WITH changes AS (
    SELECT DISTINCT ON (table_name, cdc_lsn) *, landed_at >= '2025-01-01' AS after_pause
    FROM feed_rows
    ORDER BY after_pause, extracted_at
)
SELECT
    if(table_name LIKE 'erp%', 'erp', 'crm') AS source_system,
    table_name,
    (row_number() OVER syncs)::INTEGER AS sync_no,
    min(cdc_lsn) AS first_lsn,
    max(max(cdc_lsn)) OVER syncs AS confirmed_lsn,
    count(*) FILTER (cdc_op = 'I') AS inserts,
    count(*) FILTER (cdc_op = 'U') AS updates,
    count(*) FILTER (cdc_op = 'D') AS deletes
FROM changes
GROUP BY table_name, after_pause
WINDOW syncs AS (PARTITION BY table_name ORDER BY after_pause)
