-- Every sales change with its raw and its cleaned columns; s, q and p are the recorded figures.
SELECT
    *,
    TRY_CAST(trunc(sls_sales) AS BIGINT) AS s,
    sls_quantity AS q,
    TRY_CAST(trunc(sls_price) AS BIGINT) AS p,
    sls_ord_num AS sales_order_id,
    sls_prd_key AS sales_prd_key,
    TRY_CAST(regexp_extract(sls_cust_id, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT)
        AS sales_cst_id,
    try_strptime(regexp_extract(sls_order_dt::TEXT, '^\d{8}$'), '%Y%m%d')::DATE AS sales_order_date,
    try_strptime(regexp_extract(sls_ship_dt::TEXT, '^\d{8}$'), '%Y%m%d')::DATE AS sales_ship_date,
    try_strptime(regexp_extract(sls_due_dt::TEXT, '^\d{8}$'), '%Y%m%d')::DATE AS sales_due_date,
    if(s IS NULL OR s <= 0 OR TRY(q * p) <> s, TRY(q * abs(p)), s) AS sales_amount,
    q AS sales_qty,
    if(p > 0, p, s / nullif(q, 0)) AS sales_unit_price
FROM sales_info
