-- uses: fact_transactions, dim_products_history
SELECT date_trunc('month', transaction_date)::DATE AS month_start, past.category AS category_then,
       present.category AS category_now, count(*) AS line_count, coalesce(sum(line_total), 0) AS spend
FROM fact_transactions AS lines
LEFT JOIN dim_products_history AS past ON past.product_id = lines.product_id
    AND transaction_date >= coalesce(past.valid_from, DATE '-infinity')
    AND transaction_date < coalesce(past.valid_to, DATE 'infinity')
LEFT JOIN dim_products_history AS present ON present.product_id = lines.product_id
    AND present.valid_to IS NULL
GROUP BY ALL
