SELECT * FROM dim_customers_snapshot
WHERE valid_from <= '2025-01-01' AND coalesce(valid_to, 'infinity') > '2025-01-01'
