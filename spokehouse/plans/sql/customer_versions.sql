-- The customer history after all runs: plain, honouring source deletes, and as columns change.
WITH seen AS (
    SELECT
        *,
        first(cdc_op) OVER (PARTITION BY run_no, raw_id ORDER BY cdc_lsn DESC, extracted_at DESC)
            AS last_op,
        unnest(['plain', 'live', 'evolving']) AS history
    FROM customer_changes JOIN runs ON landed_at < landed_before
), crm AS (
    SELECT DISTINCT ON (history, run_no, raw_id) * FROM seen
    WHERE raw_id <> '' AND extracted_at > '1900-01-01' AND NOT (history = 'live' AND last_op = 'D')
    ORDER BY cst_create_date DESC NULLS LAST, extracted_at DESC, cdc_lsn DESC
), countries AS (
    SELECT DISTINCT ON (run_no, cid) run_no, cid AS cst_key, cntry
    FROM location_changes JOIN runs ON landed_at < landed_before
    ORDER BY extracted_at DESC, cdc_lsn DESC
), births AS (
    SELECT DISTINCT ON (run_no, cst_id)
        run_no, cst_id AS cst_key, if(birth_date < run_time, birth_date, NULL) AS born
    FROM demographic_changes JOIN runs ON landed_at < landed_before
    ORDER BY extracted_at DESC, cdc_lsn DESC
), states (
    history, run_no, customer_key, customer_id, customer_number, customer_firstname,
    customer_lastname, customer_fullname, customer_marital_status, customer_gender,
    customer_country, customer_birth_date, customer_created_on, valid_from
) AS (
    SELECT
        history, run_no,
        row_number() OVER (
            PARTITION BY history, run_no ORDER BY cst_id NULLS FIRST, extracted_at, cdc_lsn
        ),
        cst_id, cst_key, cst_firstname, cst_lastname, cst_firstname || ' ' || cst_lastname,
        cst_marital_status, cst_gender,
        if((history, run_no) = ('evolving', 1), NULL, cntry),
        if((history, run_no) = ('evolving', 1), NULL, born),
        if((history, run_no) = ('evolving', 3), NULL, cst_create_date),
        run_time
    FROM crm LEFT JOIN countries USING (run_no, cst_key) LEFT JOIN births USING (run_no, cst_key)
    QUALIFY cst_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY history, run_no, cst_id ORDER BY extracted_at DESC, cdc_lsn DESC
    )
), stretches AS (
    SELECT
        *,
        (history, customer_id, customer_marital_status, customer_gender, customer_country)
            AS tracked,
        run_no - row_number() OVER (PARTITION BY tracked ORDER BY run_no) AS stretch
    FROM states
), openings AS (
    SELECT *, max(run_no) OVER same + 1 AS closing_run FROM stretches
    WINDOW same AS (PARTITION BY tracked, stretch)
    QUALIFY run_no = min(run_no) OVER same
)
SELECT history, COLUMNS('^customer_'), valid_from, runs.run_time AS valid_to
FROM openings LEFT JOIN runs ON runs.run_no = closing_run
