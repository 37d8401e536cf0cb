-- uses: enrich_order_lines
SELECT household_id, week_start, coalesce(sum(line_total), 0) AS total_spend,
       count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS item_count,
       item_count / order_count AS avg_basket_size, count(DISTINCT category) AS category_count
FROM enrich_order_lines
GROUP BY household_id, week_start
