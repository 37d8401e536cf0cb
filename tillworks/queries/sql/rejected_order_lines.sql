-- uses: valid_order_lines, written_times
WITH valid AS (
    SELECT row_no, min(row_no) OVER (PARTITION BY order_id, product_id) AS first_row_no
    FROM valid_order_lines
    WHERE batch_date IS NULL
), texts AS (
    SELECT row_no, order_timestamp, CASE WHEN COLUMNS('_id') NOT IN $NULL_WORDS THEN COLUMNS('_id') END
    FROM raw_order_lines
)
SELECT row_no, order_id, product_id,
       CASE WHEN order_id IS NULL THEN 'null_order_id'
            WHEN household_id IS NULL THEN 'null_household_id'
            WHEN product_id IS NULL THEN 'null_product_id'
            WHEN first_row_no IS NULL THEN 'bad_date'
            ELSE 'duplicate' END AS reason,
       first_row_no
FROM texts LEFT JOIN valid USING (row_no)
WHERE first_row_no IS DISTINCT FROM row_no
