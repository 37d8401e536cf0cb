-- uses: extract_transactions, enrich_transactions
SELECT 1 AS load_no, count(*) AS input_rows, count(*) AS stored_rows, 10 AS column_count,
       coalesce(sum(sales_amount), 0) AS spend
FROM extract_transactions
UNION ALL
SELECT unnest([2, 3]), count(*), count(*), 17, coalesce(sum(sales_amount), 0)
FROM enrich_transactions
