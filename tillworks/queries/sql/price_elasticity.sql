-- uses: enrich_order_lines
WITH observations AS (
    SELECT category, subcategory, product_id, ln(sum(quantity)) AS y,
           ln(sum(line_total) / sum(quantity)) AS x
    FROM enrich_order_lines
    WHERE category IS NOT NULL AND subcategory IS NOT NULL AND quantity > 0
      AND round(line_total * 100) >= 1
    GROUP BY category, subcategory, product_id, week_start
), centred AS (
    SELECT *, x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy
    FROM observations WINDOW own AS (PARTITION BY product_id)
)
SELECT category, subcategory, count(*) AS observation_count, count(DISTINCT product_id) AS product_count,
       CASE WHEN sum(dx * dx) >= 1e-9 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred
GROUP BY category, subcategory
