WITH loads AS (
    SELECT run_time, unnest([
        'customer_info', 'product_info', 'sales_info',
        'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2'
    ]) AS table_name
    FROM runs
)
SELECT
    table_name, loads.run_time,
    coalesce(max(newest) FILTER (k.run_time < loads.run_time), '1900-01-01') AS high_water_mark,
    sum(if(k.run_time = loads.run_time, stored_rows, 0))::BIGINT AS rows_removed,
    sum(if(k.run_time = loads.run_time, batch_rows, 0))::BIGINT AS rows_inserted,
    sum(if(k.run_time <= loads.run_time, batch_rows - stored_rows, 0))::BIGINT AS rows_stored
FROM loads LEFT JOIN batch_keys AS k USING (table_name)
GROUP BY table_name, loads.run_time
