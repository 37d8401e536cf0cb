-- uses: raw_fields, required_columns
WITH names AS (
    SELECT dataset, column_name FROM required_columns UNION ALL SELECT 'transactions', 'till_note'
), counted AS (
    SELECT *, count(text) OVER (PARTITION BY dataset, column_name, text) AS frequency
    FROM names LEFT JOIN raw_fields USING (dataset, column_name)
)
SELECT dataset, column_name, count(row_no) AS row_count, count(row_no) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       count(*) FILTER (regexp_matches(text, $PADDING)) AS padded_count,
       max(length(text))::INT AS max_length,
       first(text ORDER BY frequency DESC, text) AS top_value, max(frequency) AS top_count
FROM counted
GROUP BY dataset, column_name
