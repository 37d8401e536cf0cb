-- uses: enrich_transactions
SELECT grouping(department, day_of_week)::INT AS rollup_level, department, day_of_week,
       count(*) AS line_count, count(DISTINCT basket_id) AS basket_count,
       coalesce(sum(sales_amount), 0) AS spend,
       coalesce(sum(sales_amount) FILTER (is_weekend), 0) AS weekend_spend
FROM enrich_transactions
GROUP BY CUBE (department, day_of_week)
HAVING count(*) > 0
