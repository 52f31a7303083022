WITH changes AS (
    SELECT DISTINCT ON (sls_ord_num, sls_prd_key, cdc_lsn) * FROM sales_changes
    WHERE sls_ord_num <> '' ORDER BY extracted_at
), counted AS (
    SELECT
        *,
        greatest(count(*) FILTER (cdc_op = 'I') OVER product, 1) AS line_count,
        greatest(
            line_count - count(*) FILTER (cdc_op = 'D') OVER product,
            (arg_max(cdc_op, cdc_lsn) OVER product <> 'D')::INTEGER
        ) AS live_count,
        row_number() OVER (
            PARTITION BY sls_ord_num, sls_prd_key, cdc_op = 'D' ORDER BY cdc_lsn DESC
        ) AS recency,
        CASE
            WHEN recency > if(cdc_op = 'D', line_count - live_count, live_count) THEN NULL
            WHEN cdc_op = 'D' THEN 'deleted'
            WHEN sls_ship_dt = 0 THEN 'open'
            WHEN sales_ship_date IS NULL THEN 'unclear'
            ELSE 'shipped'
        END AS state
    FROM changes
    WINDOW product AS (PARTITION BY sls_ord_num, sls_prd_key)
)
SELECT
    sales_order_id AS order_id,
    min(extracted_at) AS first_seen_at,
    count(*) FILTER (state = 'open') AS open_lines,
    count(*) FILTER (state = 'shipped') AS shipped_lines,
    count(*) FILTER (state = 'unclear') AS unclear_lines,
    count(*) FILTER (state = 'deleted') AS deleted_lines,
    coalesce(sum(sales_amount) FILTER (state = 'open'), 0)::BIGINT AS open_amount,
    min(sales_due_date) FILTER (state = 'open') AS next_due_date,
    max(sales_ship_date) FILTER (state = 'shipped') AS last_ship_date,
    CASE
        WHEN open_lines > 0 THEN if(shipped_lines > 0, 'partly shipped', 'open')
        ELSE max(state)
    END AS order_status
FROM counted
GROUP BY sales_order_id
