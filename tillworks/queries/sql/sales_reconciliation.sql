-- uses: extract_transactions, rejected_transactions
WITH fates AS (
    SELECT delivered_on, reason, coalesce(round(typed.sales_amount * 100), 0) AS cents
    FROM extract_transactions AS typed
    JOIN raw_transactions USING (row_no)
    LEFT JOIN rejected_transactions USING (row_no)
)
SELECT delivered_on, count(*) AS sent_rows, count(*) - count(reason) AS clean_rows,
       sum(cents) / 100 AS sent_amount,
       sum(if(reason = 'duplicate', cents, 0)) / 100 AS duplicate_amount,
       sum(if(reason <> 'duplicate', cents, 0)) / 100 AS unusable_amount,
       sum(if(reason IS NULL AND cents < 0, -cents, 0)) / 100 AS refund_amount,
       sum(if(reason IS NULL AND cents > 0, cents, 0)) / 100 AS clean_amount
FROM fates
GROUP BY delivered_on
