-- uses: clean_transactions, earlier_clean_lines
SELECT date_trunc('month', transaction_date)::DATE AS month_start,
       count(earlier.row_no) AS rows_before, count(later.row_no) AS rows_after,
       coalesce(sum(later.sales_amount), 0) AS spend_after,
       bool_or(earlier.row_no IS NULL OR later.row_no IS NULL) AS rewritten
FROM earlier_clean_lines AS earlier
FULL JOIN clean_transactions AS later USING (row_no, transaction_date)
GROUP BY month_start
