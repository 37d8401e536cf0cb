-- uses: written_numbers, written_times
WITH texts AS (
    SELECT DISTINCT row_no, delivered_on,
           CASE WHEN COLUMNS(* EXCLUDE (row_no, delivered_on)) NOT IN $NULL_WORDS
                THEN COLUMNS(* EXCLUDE (row_no, delivered_on)) END
    FROM order_corrections
), judged AS (
    SELECT delivered_on, CASE WHEN order_id IS NULL THEN 1
                              WHEN household_id IS NULL THEN 2
                              WHEN product_id IS NULL THEN 3
                              WHEN q.as_int IS NULL THEN 4
                              WHEN price IS NOT NULL AND p.as_float IS NULL THEN 5
                              WHEN discount IS NOT NULL AND d.as_float IS NULL THEN 6
                              WHEN day IS NULL THEN 7 END AS fault
    FROM texts
    LEFT JOIN written_times t ON t.text = order_timestamp
    LEFT JOIN written_numbers q ON q.text = quantity
    LEFT JOIN written_numbers p ON p.text = price
    LEFT JOIN written_numbers d ON d.text = discount
)
SELECT delivered_on AS batch_date, count(*) AS row_count, count(fault) AS bad_rows,
       ['order_id', 'household_id', 'product_id', 'quantity', 'unit_price', 'discount',
        'transaction_date'][min(fault)] AS failed_column,
       bad_rows = 0 AS accepted, CASE WHEN accepted THEN row_count ELSE 0 END AS stored_rows
FROM judged
GROUP BY delivered_on
