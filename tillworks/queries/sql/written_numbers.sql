-- Every number text of the feeds, read strictly as an int and as a float.
WITH texts AS (
    SELECT unnest([quantity, sales_amount]) AS text FROM raw_transactions
    UNION SELECT unit_price FROM raw_products
    UNION SELECT household_size FROM raw_households
    UNION SELECT unnest([quantity, price, discount]) FROM raw_order_lines
    UNION SELECT unnest([quantity, price, discount]) FROM order_corrections
    UNION SELECT depth_pct FROM promo_calendar
    UNION SELECT unit_cost FROM product_costs
)
SELECT text,
       CASE WHEN regexp_full_match(text, $INT) THEN try_cast(text AS BIGINT) END AS as_int,
       CASE WHEN regexp_full_match(text, $FLOAT) AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS as_float
FROM texts
