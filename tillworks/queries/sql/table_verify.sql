-- uses: enrich_transactions, basket_summary, household_summary
WITH filled(table_name, row_count, counts) AS (
    SELECT 'transactions_clean', row_no, to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM enrich_transactions) AS c
    UNION ALL SELECT 'baskets', basket_id, to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM basket_summary) AS c
    UNION ALL SELECT 'household_summary', household_id, to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM household_summary) AS c
)
SELECT table_name, column_name, column_no::INT AS column_no, row_count,
       row_count - (counts ->> column_name)::BIGINT AS null_count
FROM filled, unnest(json_keys(counts)) WITH ORDINALITY AS names(column_name, column_no)
