-- uses: written_numbers
WITH texts AS (
    SELECT row_no, CASE WHEN COLUMNS(* EXCLUDE (row_no, delivered_on)) NOT IN $NULL_WORDS
                        THEN COLUMNS(* EXCLUDE (row_no, delivered_on)) END
    FROM raw_transactions
)
SELECT texts.* REPLACE (q.as_int AS quantity, a.as_float AS sales_amount),
       q.as_int IS NOT NULL AND (a.as_float IS NOT NULL OR texts.sales_amount IS NULL) AS cast_ok
FROM texts
LEFT JOIN written_numbers q ON q.text = texts.quantity
LEFT JOIN written_numbers a ON a.text = texts.sales_amount
