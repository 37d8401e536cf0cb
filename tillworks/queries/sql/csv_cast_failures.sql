-- uses: upload_fields, csv_file_gate
SELECT dataset, column_name, text AS raw_value, count(*) AS failure_count,
       count(DISTINCT file_id) AS file_count, min(file_id) AS first_file_id
FROM upload_fields
WHERE failed AND file_id IN (SELECT file_id FROM csv_file_gate WHERE verdict = 'bad_cast')
GROUP BY dataset, column_name, text
