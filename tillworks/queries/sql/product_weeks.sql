-- Each product's units per week, and whether most of its lines had a discount.
-- uses: enrich_order_lines
SELECT product_id, category, subcategory, week_start, coalesce(sum(quantity), 0)::BIGINT AS units,
       avg((discount > 0)::INT) > 0.5 AS promoted
FROM enrich_order_lines
GROUP BY product_id, category, subcategory, week_start
