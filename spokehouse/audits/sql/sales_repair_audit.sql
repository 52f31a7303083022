WITH applied AS (
    SELECT extracted_at, s, sales_amount, unnest([
        if(s IS NULL, 'amount_missing', NULL),
        if(s <= 0, 'amount_not_positive', NULL),
        if(s > 0 AND TRY(q * p) <> s, 'amount_mismatch', NULL),
        if(p IS NULL OR p <= 0, 'price_derived', NULL),
        if(sls_order_dt IS NOT NULL AND sales_order_date IS NULL, 'order_date_invalid', NULL),
        if(sls_ship_dt IS NOT NULL AND sales_ship_date IS NULL, 'ship_date_invalid', NULL),
        if(sls_due_dt IS NOT NULL AND sales_due_date IS NULL, 'due_date_invalid', NULL),
        if(sls_cust_id IS NOT NULL AND sales_cst_id IS NULL, 'customer_id_invalid', NULL)
    ]) AS rule_name
    FROM sales_changes
    WHERE sls_ord_num IS NOT NULL AND extracted_at > '1900-01-01'
)
SELECT
    date_trunc('month', extracted_at)::DATE AS extracted_month, rule_name,
    count(*) AS row_count,
    coalesce(sum(s), 0)::BIGINT AS amount_before,
    coalesce(sum(sales_amount), 0)::BIGINT AS amount_after
FROM applied
WHERE rule_name IS NOT NULL
GROUP BY ALL
