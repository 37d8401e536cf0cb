-- uses: fact_transactions
WITH RECURSIVE held AS (
    SELECT order_id, product_id, count(DISTINCT order_id) OVER () AS all_orders
    FROM fact_transactions
    WHERE quantity > 0
), occurrences AS (
    SELECT DISTINCT order_id, all_orders, []::VARCHAR[] AS members FROM held
    UNION ALL
    SELECT order_id, all_orders, list_append(members, product_id)
    FROM occurrences JOIN held USING (order_id, all_orders)
    WHERE members = [] OR product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= greatest(5, all_orders / 1000)
)
SELECT array_to_string(members, '|') AS itemset, len(members)::INT AS set_size,
       count(*) AS order_count, count(*) / all_orders AS support
FROM occurrences
WHERE members <> []
GROUP BY members, all_orders
