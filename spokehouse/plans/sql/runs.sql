-- The default runs, each with the landing time before which it sees rows.
SELECT * FROM (VALUES
    (1, TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-01'),
    (2, TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-01'),
    (3, TIMESTAMP '2025-10-01', TIMESTAMP 'infinity')
) AS listed (run_no, run_time, landed_before)
