-- uses: enrich_order_lines
WITH bands AS (
    SELECT category, least((10 * d + g - 1) // g, 10)::INT AS depth_band, count(*) AS line_count,
           avg(quantity) AS avg_units, sum(discount) AS total_discount
    FROM (
        SELECT *, round(quantity * unit_price * 100)::HUGEINT AS g, round(discount * 100)::HUGEINT AS d
        FROM enrich_order_lines
    )
    WHERE g > 0
    GROUP BY category, depth_band
)
SELECT bands.*, bands.avg_units / plain.avg_units - 1 AS unit_lift
FROM bands
LEFT JOIN bands AS plain ON plain.category IS NOT DISTINCT FROM bands.category AND plain.depth_band = 0
