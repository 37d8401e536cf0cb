-- uses: enrich_order_lines
SELECT grouping(category, subcategory)::INT AS rollup_level, category, subcategory,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(line_total), 0) AS spend
FROM enrich_order_lines
GROUP BY ROLLUP (category, subcategory)
HAVING count(*) > 0
