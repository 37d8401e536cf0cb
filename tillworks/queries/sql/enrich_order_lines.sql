-- uses: fact_transactions, dim_products
SELECT *, date_trunc('week', transaction_date)::DATE AS week_start
FROM fact_transactions LEFT JOIN dim_products USING (product_id)
