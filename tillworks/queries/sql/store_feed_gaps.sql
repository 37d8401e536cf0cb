-- uses: clean_transactions
SELECT store_id, transaction_date + 1 AS gap_start, next_day - 1 AS gap_end,
       next_day - transaction_date - 1 AS gap_days
FROM (
    SELECT *, lead(transaction_date) OVER (PARTITION BY store_id ORDER BY transaction_date) AS next_day
    FROM clean_transactions
)
WHERE store_id IS NOT NULL AND gap_days > 0
