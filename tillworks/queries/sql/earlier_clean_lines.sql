-- The clean till lines as they stood before the latest delivery.
-- uses: extract_transactions, written_times
SELECT row_no, regexp_replace(household_id, $PADDING, '', 'g') AS household_id,
       day AS transaction_date, CASE WHEN sales_amount < 0 THEN 0 ELSE sales_amount END AS sales_amount
FROM (
    SELECT * FROM extract_transactions
    WHERE row_no IN (SELECT row_no FROM raw_transactions QUALIFY delivered_on < max(delivered_on) OVER ())
    QUALIFY row_no = min(row_no) OVER (PARTITION BY transaction_id)
) AS firsts
JOIN written_times ON text = firsts.transaction_date
WHERE COLUMNS('transaction_id|household_id|product_id') IS NOT NULL
