-- uses: clean_transactions
WITH stores AS (
    SELECT lines.store_id, list_sort(list(delivered_on - lines.transaction_date)) AS lags
    FROM clean_transactions AS lines JOIN raw_transactions USING (row_no)
    GROUP BY lines.store_id
)
SELECT store_id, len(lags) AS line_count, len([n FOR n IN lags IF n > 1]) AS late_lines,
       len([n FOR n IN lags IF n < 0]) AS early_lines, lags[(len(lags) + 1) // 2] AS median_lag,
       lags[(99 * len(lags) + 99) // 100] AS p99_lag, lags[-1] AS max_lag
FROM stores
