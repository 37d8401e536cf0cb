-- uses: fact_transactions
SELECT order_id, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS item_count,
       count(DISTINCT product_id) AS unique_products, coalesce(sum(line_total), 0) AS total_spend
FROM fact_transactions
GROUP BY order_id
