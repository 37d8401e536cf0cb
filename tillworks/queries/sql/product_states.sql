-- Each product's row in the catalog, with a null batch_date, and in every batch of changes.
WITH sent AS (
    SELECT *, NULL::DATE AS batch_date FROM raw_catalog UNION SELECT * FROM catalog_changes
), texts AS (
    SELECT row_no, CASE WHEN COLUMNS(* EXCLUDE (row_no, batch_date)) NOT IN $NULL_WORDS
                        THEN COLUMNS(* EXCLUDE (row_no, batch_date)) END, batch_date
    FROM sent
)
SELECT * EXCLUDE (row_no)
FROM texts
WHERE product_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id, batch_date)
