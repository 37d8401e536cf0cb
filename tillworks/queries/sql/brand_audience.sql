-- uses: enrich_order_lines
WITH lines AS (
    SELECT * FROM enrich_order_lines WHERE category IS NOT NULL AND quantity > 0
), leaders AS (
    SELECT category, brand AS leader FROM lines WHERE brand IS NOT NULL GROUP BY category, brand
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY sum(quantity) DESC, brand) = 1
)
SELECT category, household_id, leader AS brand, count(DISTINCT order_id) AS order_count,
       coalesce(sum(line_total), 0) AS spend
FROM lines JOIN leaders USING (category)
GROUP BY category, household_id, leader
HAVING order_count >= 3 AND count(*) FILTER (lines.brand = leader) = 0
