-- uses: upload_records
WITH named AS (
    SELECT r.file_id, r.record_no, len(r.fields) > len(h.fields) AS surplus,
           r.fields[list_position(h.fields, 'transaction_id')] AS transaction_id,
           r.fields[list_position(h.fields, 'household_id')] AS household_id,
           r.fields[list_position(h.fields, 'product_id')] AS product_id,
           r.fields[list_position(h.fields, 'store_id')] AS store_id,
           r.fields[list_position(h.fields, 'transaction_date')] AS transaction_date,
           r.fields[list_position(h.fields, 'quantity')] AS quantity,
           r.fields[list_position(h.fields, 'sales_amount')] AS sales_amount,
           r.fields[list_position(h.fields, 'till_note')] AS till_note
    FROM upload_records r JOIN upload_records h ON h.file_id = r.file_id AND h.record_no = 0
    WHERE r.dataset = 'transactions' AND r.record_no > 0
)
SELECT file_id, record_no,
       CASE WHEN COLUMNS(* EXCLUDE (file_id, record_no, surplus)) NOT IN $NULL_WORDS
            THEN COLUMNS(* EXCLUDE (file_id, record_no, surplus)) END,
       surplus
FROM named
