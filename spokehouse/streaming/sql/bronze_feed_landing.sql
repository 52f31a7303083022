SELECT
    table_name, extracted_at::DATE AS extracted_date, cdc_op,
    count(*) AS row_count, min(cdc_lsn) AS min_lsn, max(cdc_lsn) AS max_lsn
FROM feed_rows
GROUP BY ALL
