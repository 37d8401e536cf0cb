-- uses: enrich_transactions
SELECT store_id, department, count(*) AS line_count, sum(line_total) AS list_value,
       sum(sales_amount) AS paid_value, paid_value / list_value AS paid_ratio,
       count(*) FILTER (round(sales_amount, 2) > round(line_total, 2)) AS over_lines,
       count(*) FILTER (round(sales_amount, 2) < round(line_total, 2)) AS under_lines
FROM enrich_transactions
WHERE line_total > 0 AND sales_amount IS NOT NULL
GROUP BY store_id, department
