WITH named AS (
    SELECT DISTINCT table_name, unnest(map_keys(record)) AS column_name FROM csv_records
), cells AS (
    SELECT table_name, column_name, trim(record[column_name], ' ') AS cell
    FROM named JOIN csv_records USING (table_name)
    WHERE surplus_fields <= 0
)
SELECT
    table_name, column_name,
    CASE
        WHEN count(TRY_CAST(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT)) = count(*) THEN 'BIGINT'
        WHEN bool_or(NOT regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'TEXT'
        ELSE 'FLOAT'
    END AS data_type,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count
FROM cells
GROUP BY ALL
