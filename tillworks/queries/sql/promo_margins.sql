-- uses: enrich_order_lines
WITH costs AS (
    SELECT regexp_replace(product_id, $PADDING, '', 'g') AS product_id, min_by(as_float, row_no) AS unit_cost
    FROM product_costs JOIN written_numbers ON text = product_costs.unit_cost
    WHERE product_costs.product_id NOT IN $NULL_WORDS AND as_float > 0
    GROUP BY 1
), lines AS (
    SELECT *, line_total - quantity * unit_cost AS earned
    FROM enrich_order_lines LEFT JOIN costs USING (product_id)
)
SELECT date_trunc('month', transaction_date)::DATE AS month_start, category, discount > 0 AS promoted,
       count(*) AS line_count, count(earned) AS costed_lines,
       count(*) FILTER (round(100 * earned) < 0) AS loss_lines,
       coalesce(sum(line_total) FILTER (earned IS NOT NULL), 0) AS sales, coalesce(sum(earned), 0) AS margin
FROM lines
GROUP BY ALL
