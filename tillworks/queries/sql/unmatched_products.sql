-- uses: enrich_transactions, clean_products
SELECT product_id,
       CASE WHEN product_id IN (SELECT product_id FROM clean_products) THEN 'no_department'
            WHEN product_id IN (SELECT product_id FROM raw_products WHERE product_id NOT IN $NULL_WORDS)
                THEN 'dropped'
            ELSE 'not_listed' END AS reason,
       count(*) AS line_count, coalesce(sum(sales_amount), 0) AS spend
FROM enrich_transactions
WHERE department IS NULL
GROUP BY product_id
