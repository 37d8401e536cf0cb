-- uses: product_states
WITH changed AS (
    SELECT * FROM product_states
    QUALIFY [product_name, category, subcategory, brand] IS DISTINCT FROM
            lag([product_name, category, subcategory, brand])
                OVER (PARTITION BY product_id ORDER BY batch_date NULLS FIRST)
)
SELECT product_id, (row_number() OVER in_time)::INT AS version_no, product_name, category,
       subcategory, brand, batch_date AS valid_from, lead(batch_date) OVER in_time AS valid_to
FROM changed
WINDOW in_time AS (PARTITION BY product_id ORDER BY batch_date NULLS FIRST)
