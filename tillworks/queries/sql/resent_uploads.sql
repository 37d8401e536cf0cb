SELECT file_id, dataset, file_name, min(file_id) OVER same_text AS first_file_id,
       delivered_on - arg_min(delivered_on, file_id) OVER same_text AS days_later
FROM (SELECT DISTINCT * FROM csv_files WHERE csv_text <> '')
WINDOW same_text AS (PARTITION BY dataset, csv_text)
QUALIFY file_id > first_file_id
