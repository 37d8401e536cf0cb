-- The fact table's lines with the time of the sale.
-- uses: valid_order_lines
SELECT * EXCLUDE (batch_date, row_no)
FROM valid_order_lines
WHERE batch_date IS NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id, product_id)
