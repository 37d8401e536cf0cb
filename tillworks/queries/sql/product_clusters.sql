-- uses: product_pair_affinity
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM product_pair_affinity WHERE 20 * pair_orders >= orders_a + orders_b - pair_orders
), reachable AS (
    SELECT product_id, other FROM links
    UNION
    SELECT reachable.product_id, links.other FROM reachable JOIN links ON links.product_id = reachable.other
)
SELECT product_id, min(other) AS cluster_id, count(*) AS cluster_size, count(links.other) AS link_count
FROM reachable LEFT JOIN links USING (product_id, other)
GROUP BY product_id
