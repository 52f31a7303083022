SELECT * EXCLUDE (history) FROM customer_versions WHERE history = 'live'
