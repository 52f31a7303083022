WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id, translate(
        trim(cst_key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS number
    FROM customer_changes
    WHERE cst_id IS NOT NULL
), links (source, target) AS (
    SELECT a.cst_id, b.cst_id FROM numbers AS a JOIN numbers AS b USING (number)
    WHERE number NOT IN ('', 'PENDING')
    UNION ALL SELECT customer_id_a, customer_id_b FROM customer_near_duplicates
    UNION ALL SELECT customer_id_b, customer_id_a FROM customer_near_duplicates
), reached (customer_id, other) AS (
    SELECT cst_id, cst_id FROM numbers
    UNION
    SELECT customer_id, target FROM reached JOIN links ON source = other
)
SELECT customer_id, min(other) AS master_id, count(DISTINCT other) AS cluster_size
FROM reached
GROUP BY ALL
