-- uses: raw_fields, required_columns, rejected_transactions, household_summary
WITH keys AS (
    SELECT dataset, count(row_no) AS extracted,
           count(DISTINCT [text]) FILTER (row_no IS NOT NULL) AS deduplicated
    FROM required_columns LEFT JOIN raw_fields USING (dataset, column_name)
    WHERE column_no = 1 AND dataset IN ('transactions', 'products', 'households')
    GROUP BY dataset
)
SELECT * FROM keys UNPIVOT (row_count FOR stage IN (extracted, deduplicated))
UNION ALL SELECT 'transactions', 'cleaned', count(*) FROM clean_transactions
UNION ALL SELECT 'products', 'cleaned', count(*) FROM clean_products
UNION ALL SELECT 'households', 'cleaned', count(*) FROM clean_households
UNION ALL SELECT 'transactions', 'ids_present', count(*) + (SELECT count(*) FROM clean_transactions)
          FROM rejected_transactions WHERE reason = 'bad_date'
UNION ALL SELECT 'transactions', 'enriched', count(*) FROM enrich_transactions
UNION ALL SELECT 'transactions', 'baskets', count(*) FROM basket_summary
UNION ALL SELECT 'transactions', 'households', count(*) FROM household_summary
