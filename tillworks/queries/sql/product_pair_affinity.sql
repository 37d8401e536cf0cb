-- uses: fact_transactions
WITH held AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS holders,
           count(DISTINCT order_id) OVER () AS all_orders
    FROM fact_transactions WHERE quantity > 0
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.holders AS orders_a, b.holders AS orders_b, count(*) / a.holders AS confidence_ab,
       count(*) / b.holders AS confidence_ba, count(*) * a.all_orders / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders, a.all_orders
HAVING count(*) >= 5
