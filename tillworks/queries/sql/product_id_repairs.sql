-- uses: clean_transactions, clean_products
WITH orphans AS (
    SELECT product_id, count(*) AS line_count, coalesce(sum(sales_amount), 0) AS spend
    FROM clean_transactions
    WHERE product_id NOT IN (SELECT product_id FROM clean_products)
    GROUP BY product_id
)
SELECT orphans.product_id, min(listed.product_id) AS suggested_id, count(*) AS candidate_count,
       line_count, spend
FROM orphans
JOIN clean_products AS listed
  ON upper(replace(regexp_replace(listed.product_id, $PADDING, '', 'g'), 'ß', 'ss'))
     = upper(replace(orphans.product_id, 'ß', 'ss'))
WHERE orphans.product_id <> ''
GROUP BY ALL
