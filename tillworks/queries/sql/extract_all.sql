-- uses: quality_report
SELECT dataset,
       (max(observed) FILTER (check_name = 'row_count'))::BIGINT AS row_count,
       (sum(observed) FILTER (check_name = 'cast_failures'))::BIGINT AS cast_failures,
       max(observed) FILTER (check_name = 'null_rate') AS worst_null_rate,
       max(observed) FILTER (check_name = 'duplicate_rate') AS duplicate_rate,
       CASE WHEN bool_or(check_name = 'cast_failures' AND NOT passed) THEN 'bad_cast'
            WHEN bool_or(check_name = 'row_count' AND NOT passed) THEN 'too_few_rows'
            WHEN bool_or(check_name = 'null_rate' AND NOT passed) THEN 'too_many_nulls'
            WHEN bool_or(check_name = 'duplicate_rate' AND NOT passed) THEN 'too_many_duplicates'
            ELSE 'ok' END AS verdict
FROM quality_report
WHERE dataset IN ('transactions', 'products', 'households')
GROUP BY dataset
