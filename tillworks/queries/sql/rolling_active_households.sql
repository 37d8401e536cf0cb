-- uses: clean_transactions
SELECT day AS transaction_date,
       count(DISTINCT household_id) FILTER (trips.transaction_date = day) AS active_1d,
       count(DISTINCT household_id) FILTER (trips.transaction_date > day - 7) AS active_7d,
       count(DISTINCT household_id) AS active_28d
FROM (SELECT DISTINCT transaction_date AS day FROM clean_transactions)
JOIN (SELECT DISTINCT household_id, transaction_date FROM clean_transactions) AS trips
    ON trips.transaction_date BETWEEN day - 27 AND day
GROUP BY day
