-- uses: clean_transactions, fact_transactions, clean_products, dim_products, clean_households
WITH used(dataset, key_column, id) AS (
    SELECT 'transactions', 'product_id', product_id FROM clean_transactions
    UNION ALL SELECT 'transactions', 'household_id', household_id FROM clean_transactions
    UNION ALL SELECT 'order_lines', 'product_id', product_id FROM fact_transactions
    UNION ALL SELECT 'order_lines', 'household_id', household_id FROM fact_transactions
), listed(dataset, key_column, id) AS (
    SELECT 'transactions', 'product_id', product_id FROM clean_products
    UNION ALL SELECT 'order_lines', 'product_id', product_id FROM dim_products
    UNION ALL SELECT unnest(['transactions', 'order_lines']), 'household_id', household_id
              FROM clean_households
), orphans AS (
    SELECT * FROM used ANTI JOIN listed USING (dataset, key_column, id)
), findings AS (
    SELECT *, 'line' AS finding FROM used
    UNION ALL SELECT *, 'orphan' FROM orphans
    UNION ALL SELECT *, 'padded' FROM orphans
              SEMI JOIN (SELECT * REPLACE (regexp_replace(id, $PADDING, '', 'g') AS id) FROM listed)
              USING (dataset, key_column, id)
    UNION ALL SELECT *, 'unused' FROM listed ANTI JOIN used USING (dataset, key_column, id)
)
SELECT dataset, key_column, count(*) FILTER (finding = 'line') AS line_count,
       count(*) FILTER (finding = 'orphan') AS orphan_lines,
       count(DISTINCT id) FILTER (finding = 'orphan') AS orphan_keys,
       count(DISTINCT id) FILTER (finding = 'padded') AS padded_keys,
       count(*) FILTER (finding = 'unused') AS unused_keys
FROM (VALUES ('transactions', 'product_id'), ('transactions', 'household_id'),
             ('order_lines', 'product_id'), ('order_lines', 'household_id')) AS checks(dataset, key_column)
LEFT JOIN findings USING (dataset, key_column)
GROUP BY dataset, key_column
