-- uses: product_states
SELECT * FROM product_states
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_date DESC NULLS LAST) = 1
