-- uses: table_verify, earlier_clean_lines, fact_transactions, fact_upsert
WITH lines(phase, transaction_id, household_id, day, amount) AS (
    SELECT 'first', regexp_replace(transaction_id, $PADDING, '', 'g'), e.* EXCLUDE (row_no)
    FROM earlier_clean_lines e JOIN raw_transactions USING (row_no)
    UNION ALL
    SELECT 'reloaded', transaction_id, household_id, transaction_date, sales_amount FROM clean_transactions
), stored(phase, table_name, key, amount) AS (
    SELECT phase, 'transactions_clean', [transaction_id], amount FROM lines
    UNION ALL SELECT phase, 'baskets', [household_id, day::VARCHAR], sum(amount) FROM lines GROUP BY ALL
    UNION ALL SELECT phase, 'household_summary', [household_id], sum(amount) FROM lines GROUP BY ALL
    UNION ALL SELECT 'first', 'fact_transactions', [order_id, product_id], line_total FROM fact_transactions
    UNION ALL SELECT 'reloaded', 'fact_transactions', [order_id, product_id], line_total FROM fact_upsert
), per_key AS (
    SELECT phase, table_name, count(*) AS copies, sum(amount) AS amount
    FROM stored GROUP BY phase, table_name, key
), tables AS (
    SELECT table_name, string_agg(column_name, ',' ORDER BY column_no) AS column_names
    FROM table_verify GROUP BY table_name
    UNION ALL SELECT 'fact_transactions',
        'order_id,household_id,product_id,quantity,unit_price,discount,transaction_date,line_total'
)
SELECT phase, table_name, column_names, coalesce(sum(copies), 0)::BIGINT AS row_count,
       count(*) FILTER (copies > 1) AS repeated_keys, coalesce(sum(amount), 0) AS spend
FROM (VALUES ('first'), ('reloaded')) AS phases(phase)
CROSS JOIN tables
LEFT JOIN per_key USING (phase, table_name)
GROUP BY phase, table_name, column_names
