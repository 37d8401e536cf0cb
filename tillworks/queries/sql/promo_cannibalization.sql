-- uses: product_weeks
WITH shelves AS (
    SELECT category, subcategory, week_start, sum(units) AS shelf_units FROM product_weeks GROUP BY ALL
), weeks AS (
    SELECT product_id, coalesce(promoted, false) AS promoted, shelf_units - coalesce(units, 0) AS siblings
    FROM (SELECT DISTINCT product_id, category, subcategory FROM product_weeks)
    JOIN shelves USING (category, subcategory)
    LEFT JOIN product_weeks USING (product_id, week_start)
)
SELECT product_id, count(*) FILTER (promoted) AS promo_weeks, count(*) FILTER (NOT promoted) AS other_weeks,
       avg(siblings) FILTER (promoted) AS sibling_units_promo,
       avg(siblings) FILTER (NOT promoted) AS sibling_units_other,
       sibling_units_promo / nullif(sibling_units_other, 0) AS sibling_ratio
FROM weeks
GROUP BY product_id
HAVING promo_weeks > 0 AND other_weeks > 0
