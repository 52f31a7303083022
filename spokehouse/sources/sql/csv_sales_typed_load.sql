WITH marked AS (
    SELECT *, CASE
        WHEN surplus_fields <> 0 THEN 'field_count'
        WHEN list_bool_or([
            record[c] IS NOT NULL
            AND TRY_CAST(regexp_extract(record[c], '^ *[+-]?\d+ *$') AS BIGINT) IS NULL
            FOR c IN ['sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_quantity']
        ] || [
            NOT regexp_full_match(record[c], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            FOR c IN ['sls_sales', 'sls_price']
        ]) THEN 'bad_number'
        ELSE 'loaded'
    END AS load_status,
    if(load_status = 'loaded', record, NULL) AS kept
    FROM csv_records
    WHERE table_name = 'sales_info'
)
SELECT
    file_name, line_no, load_status,
    kept['sls_ord_num'] AS sls_ord_num,
    kept['sls_prd_key'] AS sls_prd_key,
    kept['sls_cust_id'] AS sls_cust_id,
    kept['sls_order_dt']::BIGINT AS sls_order_dt,
    kept['sls_ship_dt']::BIGINT AS sls_ship_dt,
    kept['sls_due_dt']::BIGINT AS sls_due_dt,
    kept['sls_sales']::DOUBLE AS sls_sales,
    kept['sls_quantity']::BIGINT AS sls_quantity,
    kept['sls_price']::DOUBLE AS sls_price
FROM marked
