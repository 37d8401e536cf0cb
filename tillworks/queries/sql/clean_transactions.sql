-- uses: extract_transactions, written_times
SELECT row_no, regexp_replace(COLUMNS('_id'), $PADDING, '', 'g'), day AS transaction_date,
       CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS quantity,
       CASE WHEN sales_amount < 0 THEN 0 ELSE sales_amount END AS sales_amount,
       regexp_replace(till_note, $PADDING, '', 'g') AS till_note
FROM (
    SELECT * FROM extract_transactions
    QUALIFY row_no = min(row_no) OVER (PARTITION BY transaction_id)
) AS firsts
JOIN written_times ON text = firsts.transaction_date
WHERE COLUMNS('transaction_id|household_id|product_id') IS NOT NULL
