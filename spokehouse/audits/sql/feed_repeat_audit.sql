WITH numbered AS (
    SELECT
        *,
        rank() OVER (PARTITION BY table_name, cdc_lsn ORDER BY extracted_at) AS sync_no,
        row_number() OVER (PARTITION BY table_name, cdc_lsn, extracted_at) AS copy_no
    FROM feed_rows
)
SELECT
    table_name,
    date_trunc('month', extracted_at)::DATE AS extracted_month,
    count(*) AS row_count,
    count(*) FILTER (copy_no = 1 AND sync_no = 1) AS new_changes,
    count(*) FILTER (copy_no = 1 AND sync_no > 1) AS replays,
    count(*) FILTER (copy_no > 1) AS copies
FROM numbered
GROUP BY ALL
