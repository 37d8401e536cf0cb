-- uses: clean_transactions
WITH trips AS (
    SELECT household_id, transaction_date, max(transaction_date) OVER () AS today,
           transaction_date
               - lag(transaction_date) OVER (PARTITION BY household_id ORDER BY transaction_date) AS gap
    FROM clean_transactions GROUP BY household_id, transaction_date
)
SELECT household_id, count(*) AS total_trips, median(gap) AS median_gap, max(gap) AS max_gap,
       min(today - transaction_date) AS days_since_last, days_since_last > 3 * median_gap AS overdue
FROM trips
GROUP BY household_id
HAVING count(*) >= 2
