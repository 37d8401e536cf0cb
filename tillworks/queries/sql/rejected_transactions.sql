-- uses: extract_transactions, clean_transactions
WITH marked AS (
    SELECT *, min(row_no) OVER (PARTITION BY transaction_id) AS first_no
    FROM extract_transactions LEFT JOIN written_times ON text = transaction_date
)
SELECT row_no, transaction_id,
       CASE WHEN transaction_id IS NULL THEN 'null_transaction_id'
            WHEN row_no > first_no THEN 'duplicate'
            WHEN household_id IS NULL THEN 'null_household_id'
            WHEN product_id IS NULL THEN 'null_product_id'
            ELSE 'bad_date' END AS reason,
       CASE WHEN reason = 'duplicate' THEN first_no END AS first_row_no,
       reason = 'duplicate' AND household_id IS NOT NULL AND product_id IS NOT NULL
           AND day IS NOT NULL AND first_no NOT IN (SELECT row_no FROM clean_transactions)
           AS recoverable
FROM marked
WHERE row_no NOT IN (SELECT row_no FROM clean_transactions)
