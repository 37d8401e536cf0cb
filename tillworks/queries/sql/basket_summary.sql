-- uses: enrich_transactions
SELECT basket_id, household_id, transaction_date,
       first(store_id ORDER BY row_no) FILTER (store_id IS NOT NULL) AS store_id,
       coalesce(sum(quantity), 0)::BIGINT AS item_count,
       count(DISTINCT product_id) AS unique_products,
       coalesce(sum(sales_amount), 0) AS total_spend, avg(sales_amount) AS avg_item_price,
       count(DISTINCT department) AS departments_visited,
       count(DISTINCT category) AS category_breadth
FROM enrich_transactions
GROUP BY basket_id, household_id, transaction_date
