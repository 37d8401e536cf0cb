-- uses: written_numbers
WITH texts AS (
    SELECT row_no, CASE WHEN COLUMNS(* EXCLUDE (row_no)) NOT IN $NULL_WORDS
                        THEN COLUMNS(* EXCLUDE (row_no)) END
    FROM raw_products
)
SELECT product_id, product_name,
       upper(replace(regexp_replace(COLUMNS('department|category|brand'), $PADDING, '', 'g'), 'ß', 'SS')),
       CASE WHEN as_float < 0 THEN 0 ELSE as_float END AS unit_price
FROM texts LEFT JOIN written_numbers ON text = texts.unit_price
QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id)
    AND product_id IS NOT NULL AND product_name IS NOT NULL
