-- uses: extract_transactions, written_times
SELECT transaction_date AS date_text, count(*) AS row_count, day AS parsed_date,
       strftime(day, '%Y-%m-%d') AS iso_date
FROM extract_transactions LEFT JOIN written_times ON text = transaction_date
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date, day
