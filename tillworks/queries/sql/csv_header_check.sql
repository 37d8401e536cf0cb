-- uses: upload_records, required_columns
WITH declared AS (
    SELECT dataset, list(column_name ORDER BY column_no) AS names
    FROM required_columns
    WHERE dataset IN ('transactions', 'products', 'households')
    GROUP BY dataset
)
SELECT file_id, dataset,
       coalesce(array_to_string([n FOR n IN names IF NOT list_contains(fields, n)], '|'), '')
           AS missing_columns,
       coalesce(array_to_string([f FOR f IN fields IF NOT list_contains(names, f)], '|'), '')
           AS extra_columns,
       list_has_all(fields, names) AS passed
FROM upload_records JOIN declared USING (dataset)
WHERE record_no = 0
