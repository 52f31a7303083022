WITH marked AS (
    SELECT table_name, CASE
        WHEN surplus_fields <> 0 THEN 'field_count'
        WHEN record['prd_id'] IS NOT NULL
            AND TRY_CAST(regexp_extract(record['prd_id'], '^ *[+-]?\d+ *$') AS BIGINT) IS NULL
            OR NOT regexp_full_match(record['prd_cost'], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            OR TRY_CAST(record['cst_create_date'] AS DATE)::TEXT
                IS DISTINCT FROM record['cst_create_date']
        THEN 'bad_number'
        ELSE 'loaded'
    END AS load_status
    FROM csv_records
    WHERE table_name <> 'sales_info'
    UNION ALL
    SELECT 'sales_info', load_status FROM csv_sales_typed_load
)
SELECT table_name, load_status, count(*) AS row_count FROM marked GROUP BY ALL
