-- Every required field of every uploaded record, with the outcome of its cast.
-- uses: upload_records, required_columns
WITH texts AS (
    SELECT r.file_id, r.dataset, r.record_no, column_name, column_no, kind,
           r.fields[list_position(h.fields, column_name)] AS sent,
           CASE WHEN sent NOT IN $NULL_WORDS THEN sent END AS text
    FROM upload_records r
    JOIN upload_records h ON h.file_id = r.file_id AND h.record_no = 0 AND r.record_no > 0
    JOIN required_columns c ON c.dataset = r.dataset
)
SELECT * EXCLUDE (sent), CASE kind
    WHEN 'int' THEN try_cast(text AS BIGINT) IS NULL OR NOT regexp_full_match(text, $INT)
    WHEN 'float' THEN text IS NOT NULL
        AND NOT (regexp_full_match(text, $FLOAT) AND coalesce(isfinite(try_cast(text AS DOUBLE)), false))
    ELSE false END AS failed
FROM texts
