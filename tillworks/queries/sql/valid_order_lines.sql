-- Order lines and their corrections after cleaning, before copies are settled.
-- uses: written_numbers, written_times
WITH sent AS (
    SELECT * EXCLUDE (delivered_on), NULL::DATE AS batch_date FROM raw_order_lines
    UNION ALL SELECT * FROM order_corrections
), texts AS (
    SELECT row_no, batch_date, CASE WHEN COLUMNS(* EXCLUDE (row_no, batch_date)) NOT IN $NULL_WORDS
                                    THEN COLUMNS(* EXCLUDE (row_no, batch_date)) END
    FROM sent
), cleaned AS (
    SELECT regexp_replace(COLUMNS('_id'), $PADDING, '', 'g'),
           CASE WHEN q.as_int < 0 THEN 0 ELSE q.as_int END AS quantity,
           CASE WHEN p.as_float < 0 THEN 0 ELSE p.as_float END AS unit_price,
           CASE WHEN d.as_float > 0 THEN d.as_float ELSE 0 END AS discount,
           day AS transaction_date, sold_at, batch_date, row_no
    FROM texts
    JOIN written_times t ON t.text = order_timestamp
    LEFT JOIN written_numbers q ON q.text = texts.quantity
    LEFT JOIN written_numbers p ON p.text = texts.price
    LEFT JOIN written_numbers d ON d.text = texts.discount
    WHERE COLUMNS('_id') IS NOT NULL
)
SELECT *, quantity * unit_price - discount AS line_total FROM cleaned
