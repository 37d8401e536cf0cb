-- uses: written_numbers
WITH texts AS (
    SELECT row_no, CASE WHEN COLUMNS(* EXCLUDE (row_no)) NOT IN $NULL_WORDS
                        THEN COLUMNS(* EXCLUDE (row_no)) END
    FROM raw_households
)
SELECT household_id,
       upper(replace(regexp_replace(loyalty_tier, $PADDING, '', 'g'), 'ß', 'SS')) AS loyalty_tier,
       CASE WHEN as_int < 1 THEN 1 ELSE as_int END AS household_size, zip_code
FROM texts LEFT JOIN written_numbers ON text = texts.household_size
WHERE household_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY household_id)
