-- Every record, as a map from its cleaned header names to its non-null fields.
WITH split AS (
    SELECT *, [
        if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM csv_lines
), headers AS (
    SELECT DISTINCT ON (table_name, file_name)
        table_name, file_name, line_no AS header_line,
        [replace(lower(regexp_replace(f, '^\s+|\s+$', '', 'g')), ' ', '_')
         FOR f IN fields] AS header
    FROM split
    ORDER BY line_no
)
SELECT
    table_name, file_name, line_no, len(fields) - len(header) AS surplus_fields,
    MAP(header, [
        if(f IN ('', 'NULL', 'null', 'NA', 'N/A', 'n/a', 'NaN'), NULL, f)
        FOR f IN list_resize(fields, len(header))
    ]) AS record
FROM split JOIN headers USING (table_name, file_name)
WHERE line_no > header_line AND line_text <> ''
