-- Compares all pairs with one birth date, position by position, as code points and not as bytes.
WITH named AS (
    SELECT customer_id, customer_birth_date AS birth_date, lower(customer_fullname) AS name
    FROM (SELECT DISTINCT ON (customer_id) * FROM dim_customers ORDER BY customer_key DESC)
    WHERE customer_firstname <> '' AND customer_lastname <> ''
        AND customer_birth_date > '1900-01-01'
)
SELECT
    a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, birth_date,
    (a.name <> b.name)::INT AS edit_distance
FROM named AS a JOIN named AS b USING (birth_date)
WHERE a.customer_id < b.customer_id AND list_bool_or([
    left(a.name, i) = left(b.name, i) AND (
        substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
        OR substr(a.name, i + 1) = substr(b.name, i + 2)
    )
    FOR i IN range(least(length(a.name), length(b.name)) + 1)
])
