-- uses: household_summary, earlier_clean_lines
SELECT *, household_id IN (
    SELECT household_id FROM clean_transactions ANTI JOIN earlier_clean_lines USING (row_no)
    UNION SELECT household_id FROM earlier_clean_lines ANTI JOIN clean_transactions USING (row_no)
) AS touched
FROM household_summary
