-- Every text field of the five raw datasets, one per row, with null words as null.
SELECT dataset, row_no, column_name, CASE WHEN text NOT IN $NULL_WORDS THEN text END AS text
FROM (
    SELECT 'transactions' AS dataset, row_no, column_name, text FROM raw_transactions
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no, delivered_on))))
    UNION ALL SELECT 'products', row_no, column_name, text FROM raw_products
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL SELECT 'households', row_no, column_name, text FROM raw_households
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL SELECT 'order_lines', row_no, column_name, text FROM raw_order_lines
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no, delivered_on))))
    UNION ALL SELECT 'catalog', row_no, column_name, text FROM raw_catalog
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
