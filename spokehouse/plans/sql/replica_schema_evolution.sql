WITH logs AS (
    SELECT *, ['customer_info', 'product_info', 'sales_info'] AS followed FROM crm_change_log
    UNION ALL SELECT *, ['erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2'] FROM erp_change_log
), synced AS (
    SELECT *, unnest(['2025-04-01', '2025-07-01', '2025-10-01']::TIMESTAMP[]) AS sync_time FROM logs
), captured AS (
    SELECT * FROM synced
    QUALIFY lsn <= max(lsn) FILTER (committed_at < sync_time OR sync_time = '2025-10-01')
        OVER (PARTITION BY followed, sync_time)
), keyed AS (
    SELECT *, [
        [f.value FOR f IN fields IF f.name = part][1] FOR part IN MAP {
            'customer_info': ['cst_id'], 'product_info': ['prd_id'],
            'sales_info': ['sls_ord_num', 'sls_prd_key'],
            'erp_cust_az12': ['cid'], 'erp_loc_a101': ['cid'], 'erp_px_cat_g1v2': ['id']
        }[table_name]
    ] AS row_key,
    op <> 'D' AND lsn = max(lsn) OVER (PARTITION BY sync_time, table_name, row_key) AS is_live
    FROM captured
    WHERE table_name IN followed AND op IN ('I', 'U', 'D') AND list_count(row_key) = len(row_key)
), placed AS (
    SELECT sync_time, table_name, lsn, is_live, unnest(fields, recursive := true),
        generate_subscripts(fields, 1) AS place,
        count(*) FILTER (is_live) OVER (PARTITION BY sync_time, table_name) AS row_count
    FROM keyed
), cells AS (
    SELECT DISTINCT ON (sync_time, table_name, lsn, name) *,
        CASE type WHEN 'BIGINT' THEN 1 WHEN 'FLOAT' THEN 2 ELSE 3 END AS width,
        CASE width
            WHEN 1 THEN TRY_CAST(regexp_extract(value, '^ *[+-]?\d+ *$') AS BIGINT)
            WHEN 2 THEN TRY_CAST(
                regexp_extract(value, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
        END AS number
    FROM placed WHERE regexp_full_match(name, '[a-z0-9_]+') ORDER BY place
)
SELECT
    sync_time, table_name, name AS column_name,
    ['BIGINT', 'FLOAT', 'TEXT'][max(width)] AS data_type,
    row_count,
    row_count - count(value) FILTER (is_live AND (width = 3 OR number IS NOT NULL)) AS null_count,
    if(max(width) < 3, sum(number) FILTER (is_live), NULL) AS value_sum
FROM cells
GROUP BY sync_time, table_name, name, row_count
