-- uses: upload_records, upload_fields, csv_header_check
WITH shapes AS (
    SELECT file_id, count(*) - 1 AS records,
           max(len(fields)) = max(len(fields)) FILTER (record_no = 0) AS readable
    FROM upload_records GROUP BY file_id
), per_column AS (
    SELECT file_id, column_name, column_no, bool_or(failed) AS miscast,
           (count(*) - count(text)) / count(*) > 0.05 AS too_empty,
           column_no = 1 AND (count(*) - count(DISTINCT [text])) / count(*) > 0.01 AS too_repeated
    FROM upload_fields GROUP BY file_id, column_name, column_no
), offenders AS (
    SELECT file_id, arg_min(column_name, column_no) FILTER (miscast) AS miscast,
           arg_min(column_name, column_no) FILTER (too_empty) AS too_empty,
           arg_min(column_name, column_no) FILTER (too_repeated) AS too_repeated
    FROM per_column GROUP BY file_id
)
SELECT file_id, files.dataset, CASE WHEN readable THEN records END AS record_count,
       CASE WHEN csv_text IS NULL THEN 'missing_file'
            WHEN readable IS NOT TRUE THEN 'unreadable'
            WHEN passed IS NULL THEN 'no_schema'
            WHEN NOT passed THEN 'missing_columns'
            WHEN miscast IS NOT NULL THEN 'bad_cast'
            WHEN records < 10 THEN 'too_few_rows'
            WHEN too_empty IS NOT NULL THEN 'too_many_nulls'
            WHEN too_repeated IS NOT NULL THEN 'too_many_duplicates'
            ELSE 'ok' END AS verdict,
       CASE verdict WHEN 'missing_columns' THEN split_part(missing_columns, '|', 1)
                    WHEN 'bad_cast' THEN miscast
                    WHEN 'too_many_nulls' THEN too_empty
                    WHEN 'too_many_duplicates' THEN too_repeated END AS failed_column
FROM (SELECT DISTINCT * FROM csv_files) AS files
LEFT JOIN shapes USING (file_id)
LEFT JOIN csv_header_check USING (file_id)
LEFT JOIN offenders USING (file_id)
