-- uses: clean_transactions
WITH days AS (
    SELECT store_id, transaction_date, count(DISTINCT household_id) AS household_count,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(sales_amount), 0) AS spend
    FROM clean_transactions GROUP BY store_id, transaction_date
)
SELECT today.*, sum(past.spend) FILTER (past.transaction_date > today.transaction_date - 7) AS spend_7d,
       sum(past.spend) FILTER (past.transaction_date = today.transaction_date - 7) AS spend_week_ago
FROM days AS today
JOIN days AS past ON past.store_id IS NOT DISTINCT FROM today.store_id
    AND past.transaction_date BETWEEN today.transaction_date - 7 AND today.transaction_date
GROUP BY ALL
