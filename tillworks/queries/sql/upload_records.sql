-- The fields of every record of every upload; the header is record 0.
SELECT file_id, dataset, record_no,
       list_transform(regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
                      lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
       ) AS fields
FROM (
    SELECT file_id, dataset, unnest(records) AS record,
           generate_subscripts(records, 1) - 1 AS record_no
    FROM (
        SELECT DISTINCT file_id, dataset,
               regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^\r\n])+') AS records
        FROM csv_files
    )
)
