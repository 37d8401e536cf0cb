-- uses: enrich_transactions
WITH products AS (
    SELECT department, date_trunc('month', transaction_date)::DATE AS month_start, product_id,
           coalesce(sum(sales_amount), 0) AS spend, count(DISTINCT household_id) AS household_count
    FROM enrich_transactions WHERE department IS NOT NULL GROUP BY ALL
)
SELECT department, month_start,
       (row_number() OVER (w ORDER BY round(spend, 2) DESC, product_id))::INT AS sales_rank,
       product_id, spend, household_count, spend / nullif(sum(spend) OVER w, 0) AS spend_share
FROM products
WINDOW w AS (PARTITION BY department, month_start)
QUALIFY sales_rank <= 10
