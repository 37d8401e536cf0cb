-- uses: fact_transactions
SELECT product_id,
       count(*) FILTER (discount > 0) AS promo_lines, count(*) FILTER (discount <= 0) AS base_lines,
       avg(quantity) FILTER (discount > 0) AS promo_avg_units,
       avg(quantity) FILTER (discount <= 0) AS base_avg_units,
       promo_avg_units / nullif(base_avg_units, 0) - 1 AS unit_lift,
       sum(line_total) FILTER (discount > 0)
           - promo_lines * avg(line_total) FILTER (discount <= 0) AS incremental_sales
FROM fact_transactions
WHERE line_total IS NOT NULL
GROUP BY product_id
