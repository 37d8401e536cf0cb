-- uses: valid_order_lines
SELECT * EXCLUDE (sold_at, batch_date, row_no), batch_date
FROM valid_order_lines
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id ORDER BY batch_date DESC NULLS LAST, row_no) = 1
