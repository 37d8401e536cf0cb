-- uses: raw_fields, required_columns, written_numbers
WITH cast_fields AS (
    SELECT dataset, column_name, kind, row_no, text,
           CASE kind WHEN 'int' THEN as_int IS NULL WHEN 'float' THEN as_float IS NULL
                     ELSE text IS NULL END AS is_null,
           column_no = 1 OR (dataset = 'order_lines' AND column_name = 'product_id') AS in_key
    FROM required_columns
    LEFT JOIN raw_fields USING (dataset, column_name)
    LEFT JOIN written_numbers USING (text)
), keys AS (
    SELECT dataset, row_no, list(text ORDER BY column_name) AS key
    FROM cast_fields WHERE in_key GROUP BY dataset, row_no
), checks(dataset, check_name, column_name, observed, threshold) AS (
    SELECT dataset, 'row_count', '*', count(row_no)::DOUBLE, 10::DOUBLE FROM keys GROUP BY dataset
    UNION ALL
    SELECT dataset, 'duplicate_rate', '*',
           (count(row_no) - count(DISTINCT key)) / nullif(count(row_no), 0), 0.01
    FROM keys GROUP BY dataset
    UNION ALL
    SELECT dataset, 'cast_failures', column_name,
           count(row_no) FILTER (is_null AND (kind = 'int' OR text IS NOT NULL)), 0
    FROM cast_fields WHERE kind <> 'str' GROUP BY dataset, column_name
    UNION ALL
    SELECT dataset, 'null_rate', column_name,
           count(row_no) FILTER (is_null) / nullif(count(row_no), 0), 0.05
    FROM cast_fields GROUP BY dataset, column_name
)
SELECT *, CASE WHEN check_name = 'row_count' THEN observed >= threshold
               ELSE coalesce(observed <= threshold, true) END AS passed
FROM checks
