-- uses: basket_summary
SELECT basket_id, row_number() OVER (ORDER BY basket_id) AS sort_position, total_spend
FROM basket_summary
