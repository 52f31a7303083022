-- The rows that each run upserts. A run's mark depends on which rows the one before kept.
WITH first_run AS (
    SELECT DISTINCT ON (raw_id) * FROM customer_changes JOIN runs ON run_no = 1
    WHERE raw_id <> '' AND landed_at < landed_before AND extracted_at > '1900-01-01'
    ORDER BY cst_create_date DESC NULLS LAST, extracted_at DESC, cdc_lsn DESC
), two_runs AS (
    FROM first_run UNION ALL (
        SELECT DISTINCT ON (raw_id) * FROM customer_changes JOIN runs ON run_no = 2
        WHERE raw_id <> '' AND landed_at < landed_before
            AND extracted_at > (SELECT coalesce(max(extracted_at), '1900-01-01') FROM first_run)
        ORDER BY cst_create_date DESC NULLS LAST, extracted_at DESC, cdc_lsn DESC
    )
), three_runs AS (
    FROM two_runs UNION ALL (
        SELECT DISTINCT ON (raw_id) * FROM customer_changes JOIN runs ON run_no = 3
        WHERE raw_id <> ''
            AND extracted_at > (SELECT coalesce(max(extracted_at), '1900-01-01') FROM two_runs)
        ORDER BY cst_create_date DESC NULLS LAST, extracted_at DESC, cdc_lsn DESC
    )
)
SELECT COLUMNS('^cst_'), cdc_lsn, extracted_at, run_time AS dwh_create_date FROM three_runs
