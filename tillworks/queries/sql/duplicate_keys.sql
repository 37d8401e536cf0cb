-- uses: extract_transactions, clean_transactions
SELECT stage, transaction_id, count(*) AS copies,
       count(DISTINCT (household_id, product_id, store_id, transaction_date, quantity, sales_amount))
           AS variants,
       min(row_no) AS first_row_no
FROM (
    SELECT 'raw' AS stage, * EXCLUDE (cast_ok) FROM extract_transactions
    UNION ALL
    SELECT 'clean', * REPLACE (transaction_date::VARCHAR AS transaction_date) FROM clean_transactions
)
GROUP BY stage, transaction_id
HAVING count(*) > 1
