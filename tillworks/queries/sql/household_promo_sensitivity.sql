-- uses: fact_transactions
SELECT household_id, count(*) AS line_count, count(*) FILTER (discount > 0) AS promo_lines,
       sum(discount) / nullif(sum(quantity * unit_price), 0) AS discount_rate,
       sum(rate) AS expected_promo_lines, promo_lines / nullif(sum(rate), 0) AS promo_index
FROM (
    SELECT *, avg((discount > 0)::INT) OVER (PARTITION BY product_id) AS rate
    FROM fact_transactions WHERE line_total IS NOT NULL
)
GROUP BY household_id
