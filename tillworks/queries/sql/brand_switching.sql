-- uses: enrich_transactions
WITH purchases AS (
    SELECT household_id, category, transaction_date, brand
    FROM enrich_transactions
    WHERE category IS NOT NULL AND brand IS NOT NULL AND quantity > 0
    GROUP BY household_id, category, transaction_date, brand
    QUALIFY row_number() OVER (
        PARTITION BY household_id, category, transaction_date ORDER BY sum(quantity) DESC, brand) = 1
), moves AS (
    SELECT household_id, category, brand AS from_brand,
           lead(brand) OVER (PARTITION BY household_id, category ORDER BY transaction_date) AS to_brand
    FROM purchases
)
SELECT category, from_brand, to_brand, count(*) AS move_count,
       count(DISTINCT household_id) AS household_count,
       count(*) / sum(count(*)) OVER (PARTITION BY category, from_brand) AS move_share
FROM moves
WHERE to_brand IS NOT NULL
GROUP BY category, from_brand, to_brand
