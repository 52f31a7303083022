WITH calendar AS (
    SELECT
        table_name,
        unnest(generate_series(min(extracted_at::DATE), max(extracted_at::DATE), INTERVAL 1 DAY))
            ::DATE AS sync_date
    FROM feed_rows
    GROUP BY table_name
), daily AS (
    SELECT
        table_name, sync_date,
        count(cdc_lsn) AS row_count,
        count(*) FILTER (cdc_op = 'D') AS delete_rows,
        count(*) FILTER (landed_at > extracted_at + INTERVAL 24 HOUR) AS late_rows
    FROM calendar
    LEFT JOIN (SELECT *, extracted_at::DATE AS sync_date FROM feed_rows)
        USING (table_name, sync_date)
    GROUP BY ALL
)
SELECT
    *,
    if(count(*) OVER week = 7, median(row_count) OVER week, NULL)::BIGINT AS usual_rows,
    CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN row_count > 2 * usual_rows THEN 'high'
        WHEN 2 * row_count < usual_rows THEN 'low'
        ELSE 'ok'
    END AS volume_status
FROM daily
WINDOW week AS (PARTITION BY table_name ORDER BY sync_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
