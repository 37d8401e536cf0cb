-- uses: enrich_order_lines
WITH planned AS (
    SELECT regexp_replace(product_id, $PADDING, '', 'g') AS product_id,
           date_trunc('week', day)::DATE AS week_start, min_by(as_int, row_no)::INT AS depth_pct
    FROM promo_calendar
    JOIN written_times t ON t.text = promo_calendar.week_start
    JOIN written_numbers n ON n.text = promo_calendar.depth_pct
    WHERE promo_calendar.product_id NOT IN $NULL_WORDS AND as_int BETWEEN 1 AND 99
    GROUP BY 1, 2
), sold AS (
    SELECT product_id, week_start, count(*) AS lines, sum(discount) AS given,
           sum(quantity * unit_price) AS gross, avg((discount > 0)::INT) > 0.5 AS promoted
    FROM enrich_order_lines
    GROUP BY product_id, week_start
)
SELECT product_id, week_start, depth_pct, coalesce(lines, 0) AS line_count,
       coalesce(given, 0) AS given_discount, coalesce(gross * depth_pct / 100, 0) AS planned_discount,
       CASE WHEN depth_pct IS NULL THEN 'unplanned' WHEN lines IS NULL THEN 'unsold'
            WHEN promoted THEN 'ran' ELSE 'not_run' END AS status
FROM planned FULL JOIN sold USING (product_id, week_start)
WHERE depth_pct IS NOT NULL OR promoted
