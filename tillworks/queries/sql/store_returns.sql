-- uses: extract_transactions, clean_transactions
WITH unfloored AS (
    SELECT clean.store_id, date_trunc('month', clean.transaction_date)::DATE AS month_start,
           typed.quantity, round(typed.sales_amount * 100) AS cents
    FROM clean_transactions AS clean JOIN extract_transactions AS typed USING (row_no)
)
SELECT store_id, month_start, count(*) AS line_count,
       count(*) FILTER (quantity < 0 OR cents < 0) AS return_lines,
       count(*) FILTER (quantity = 0 AND cents = 0) AS void_lines,
       sum(if(cents > 0, cents, 0)) / 100 AS spend,
       sum(if(cents < 0, -cents, 0)) / 100 AS refund_amount,
       refund_amount / nullif(spend, 0) AS refund_rate
FROM unfloored
GROUP BY store_id, month_start
