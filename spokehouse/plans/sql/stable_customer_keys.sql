SELECT
    cst_id AS customer_id,
    row_number() OVER (ORDER BY min(run_time), cst_id) AS stable_key,
    min(run_time) AS assigned_at,
    row_number() OVER (ORDER BY cst_id) AS rebuilt_key
FROM customer_changes JOIN runs ON landed_at < landed_before
WHERE cst_id IS NOT NULL AND extracted_at > '1900-01-01'
GROUP BY cst_id
